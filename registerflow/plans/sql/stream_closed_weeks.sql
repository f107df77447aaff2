WITH listings AS (
    SELECT *, date_trunc('week', date_range_start)::DATE AS week_start, week_start + INTERVAL 21 DAY AS closes_at,
        processed_date < closes_at AS on_time
    FROM decision_register
)
SELECT week_start, closes_at, count(*) FILTER (on_time) AS total_applications,
    count(*) FILTER (on_time AND decision = 'Refused') AS refused_count,
    round_even(refused_count / nullif(total_applications, 0) * 100 * 100, 0) / 100 AS refusal_rate,
    count(*) FILTER (NOT on_time) AS late_rows
FROM listings WHERE closes_at <= (SELECT max(processed_date) FROM decision_register) GROUP BY week_start, closes_at
