WITH runs AS (
    SELECT DISTINCT *, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS seconds FROM run_log
), checks AS (
    SELECT url, unnest(generate_series(
        date_trunc('hour', min(started_at)), (SELECT max(started_at) FROM runs), INTERVAL 1 HOUR)) AS moment
    FROM runs GROUP BY url
), due AS (
    SELECT url, date_trunc('month', moment)::DATE AS month_start, count(*) AS due_checks,
        count(*) FILTER (NOT EXISTS (
            FROM runs WHERE runs.url = checks.url AND date_trunc('hour', started_at) = moment)) AS missed_checks
    FROM checks
    WHERE isodow(moment) <= 5 AND hour(moment) BETWEEN 2 AND 8 AND NOT EXISTS (
        FROM runs WHERE runs.url = checks.url AND download_code = 0 AND parse_code = 0 AND started_at < moment
            AND strftime(started_at, '%Y-%U') = strftime(moment, '%Y-%U'))
    GROUP BY 1, 2
), started AS (
    SELECT url, date_trunc('month', started_at)::DATE AS month_start, count(*) AS run_count,
        count(*) FILTER (finished_at IS NULL) AS unfinished_runs,
        avg(seconds) FILTER (seconds >= 0) AS mean_seconds, max(seconds) FILTER (seconds >= 0) AS longest_seconds
    FROM runs GROUP BY 1, 2
)
SELECT url, month_start, coalesce(due_checks, 0) AS due_checks, coalesce(missed_checks, 0) AS missed_checks,
    coalesce(run_count, 0) AS runs, coalesce(unfinished_runs, 0) AS unfinished_runs, mean_seconds, longest_seconds
FROM due FULL JOIN started USING (url, month_start)
