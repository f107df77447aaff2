WITH runs AS (
    SELECT *, strftime(started_at, '%Y-%U') AS week_key, download_code = 0 AND parse_code = 0 AS loaded,
        row_number() OVER (PARTITION BY url, week_key ORDER BY started_at, run_id) AS place
    FROM (SELECT DISTINCT * FROM run_log)
)
SELECT url, week_key, count(*) AS runs, count(*) FILTER (loaded) > 0 AS closed,
    min(started_at) FILTER (loaded) AS closed_at, coalesce(count(*) - min(place) FILTER (loaded), 0) AS needless_runs
FROM runs GROUP BY url, week_key
