WITH runs AS (
    SELECT DISTINCT *, coalesce(download_code = 2 OR (download_code = 0 AND parse_code = 0), false) AS good FROM run_log
), islands AS (
    SELECT *, lead(started_at) OVER in_order AS next_start,
        row_number() OVER in_order - row_number() OVER (PARTITION BY url, good ORDER BY started_at, run_id) AS island
    FROM runs WINDOW in_order AS (PARTITION BY url ORDER BY started_at, run_id)
)
SELECT first(run_id ORDER BY started_at, run_id) AS first_run_id, url, min(started_at) AS first_started_at,
    max(started_at) AS last_started_at, count(*) AS failed_runs,
    last(next_start ORDER BY started_at, run_id) AS recovered_at
FROM islands WHERE NOT good GROUP BY url, island HAVING count(*) >= 3
