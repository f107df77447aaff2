WITH tries AS (
    SELECT *, coalesce(http_status < 400 AND content IS NOT NULL, false) AS good,
        row_number() OVER (PARTITION BY url ORDER BY fetched_at, response_id) AS place
    FROM file_responses
)
SELECT url, count(*) AS attempts, coalesce(min(place) FILTER (good) - 1, count(*)) AS failures_before,
    min(fetched_at) FILTER (good) AS first_good_at,
    CASE WHEN min(place) FILTER (good) = 1 THEN 'first_try' WHEN bool_or(good) THEN 'recovered'
        ELSE 'needs_retry' END AS state,
    count(DISTINCT content) FILTER (good) AS versions
FROM tries GROUP BY url
