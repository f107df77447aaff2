WITH responses AS (
    SELECT url, fetched_at, response_id, coalesce(http_status < 400, false) AND content IS NOT NULL AS good
    FROM file_responses
), counted AS (
    SELECT *, first(fetched_at) OVER so_far + INTERVAL 720 HOUR AS deadline FROM responses
    WINDOW so_far AS (PARTITION BY url ORDER BY fetched_at, response_id)
    QUALIFY NOT first(good) OVER so_far AND fetched_at <= deadline AND sum(good::INT) OVER so_far = good::INT
), addresses AS (
    SELECT url, count(*) FILTER (NOT good) AS failures, max(fetched_at) AS last_at, deadline,
        CASE WHEN bool_or(good) THEN 'recovered'
            WHEN deadline < (SELECT max(fetched_at) FROM responses) THEN 'given_up' ELSE 'waiting' END AS state
    FROM counted GROUP BY url, deadline
)
SELECT url, state, failures, CASE state WHEN 'recovered' THEN last_at WHEN 'given_up' THEN deadline END AS settled_at, (
    SELECT min(due) FROM (SELECT date_trunc('hour', last_at) + to_hours(range) AS due FROM range(1, 100))
    WHERE state = 'waiting' AND isodow(due) <= 5 AND hour(due) BETWEEN 2 AND 8
) AS next_retry_at
FROM addresses
