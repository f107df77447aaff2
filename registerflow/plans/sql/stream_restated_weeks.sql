WITH listings AS (
    SELECT *, date_trunc('week', date_range_start)::DATE AS week_start,
        processed_date < week_start + INTERVAL 21 DAY AS on_time, decision = 'Refused' AS refused
    FROM decision_register
)
SELECT week_start, count(*) FILTER (on_time) AS published_total,
    round_even(count(*) FILTER (on_time AND refused) / nullif(published_total, 0) * 100 * 100, 0) / 100
        AS published_rate,
    count(DISTINCT source_file) FILTER (NOT on_time) AS late_lists,
    max(processed_date)::DATE - week_start + 1 AS days_to_wait,
    count(*) AS total_applications, count(*) FILTER (refused) AS refused_count,
    round_even(refused_count / total_applications * 100 * 100, 0) / 100 AS refusal_rate
FROM listings GROUP BY week_start HAVING late_lists > 0
