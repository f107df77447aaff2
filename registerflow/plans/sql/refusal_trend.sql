WITH dated AS (
    SELECT decision, date_trunc('week', date_range_start)::DATE AS week_start
    FROM decision_register WHERE date_range_start IS NOT NULL
), weeks AS (
    SELECT week_start, count(decision) AS total_applications, count(*) FILTER (decision = 'Refused') AS refused_count
    FROM (SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start FROM dated)
    LEFT JOIN dated USING (week_start) GROUP BY week_start
)
SELECT *, 100 * refused_count / nullif(total_applications, 0) AS refusal_rate,
    100 * sum(refused_count) OVER recent / nullif(sum(total_applications) OVER recent, 0) AS moving_rate,
    total_applications - lag(total_applications) OVER (ORDER BY week_start) AS volume_change
FROM weeks WINDOW recent AS (ORDER BY week_start ROWS 3 PRECEDING)
