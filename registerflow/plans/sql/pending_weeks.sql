WITH calendar AS (
    SELECT url, unnest(generate_series(min(started_at)::DATE, max(started_at)::DATE, INTERVAL 1 DAY)) AS midnight
    FROM run_log GROUP BY url
)
SELECT url, week_key, count(DISTINCT run_id) AS runs, max(started_at) AS last_started_at
FROM (SELECT DISTINCT url, strftime(midnight, '%Y-%U') AS week_key FROM calendar)
LEFT JOIN (SELECT *, strftime(started_at, '%Y-%U') AS week_key FROM run_log) USING (url, week_key)
GROUP BY ALL HAVING count(*) FILTER (download_code = 0 AND parse_code = 0) = 0
