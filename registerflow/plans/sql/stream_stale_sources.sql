WITH marks AS (
    SELECT url, started_at AS silent_since FROM run_log WHERE download_code = 0 AND parse_code = 0
    UNION SELECT url, min(started_at) FROM run_log GROUP BY url
), silences AS (
    SELECT *, lead(silent_since) OVER (PARTITION BY url ORDER BY silent_since) AS recovered_at,
        epoch_us(coalesce(recovered_at, (SELECT max(started_at) FROM run_log))) - epoch_us(silent_since) AS micros
    FROM marks
)
SELECT url, silent_since, recovered_at, micros // 3600000000 AS silent_hours
FROM silences WHERE micros > 240 * 3600000000
