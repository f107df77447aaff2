WITH paused AS (
    SELECT *, coalesce(requested_at > lag(requested_at) OVER visit + INTERVAL 30 MINUTE, true) AS opens
    FROM ${classified_requests} WHERE visitor_id IS NOT NULL
    WINDOW visit AS (PARTITION BY visitor_id ORDER BY requested_at, request_id)
), asked AS (
    SELECT *, last_value(if(opens, request_id, NULL) IGNORE NULLS)
        OVER (PARTITION BY visitor_id ORDER BY requested_at, request_id) AS first_request_id
    FROM paused
), visits AS (
    SELECT first_request_id, visitor_id, min(requested_at) AS started_at, max(requested_at) AS ended_at,
        count(*) AS requests, count(DISTINCT application_number) AS distinct_numbers
    FROM asked GROUP BY ALL
), numbers AS (
    SELECT *, application_number - row_number() OVER (PARTITION BY first_request_id ORDER BY application_number) AS series
    FROM (SELECT DISTINCT first_request_id, application_number FROM asked WHERE status = 'ok')
), found AS (
    SELECT first_request_id, count(DISTINCT application_number) AS found_numbers
    FROM numbers JOIN visits USING (first_request_id) JOIN decision_register USING (application_number)
    WHERE processed_date <= ended_at GROUP BY ALL
), longest AS (
    SELECT first_request_id, max(length) AS length
    FROM (SELECT first_request_id, series, count(*) AS length FROM numbers GROUP BY ALL) GROUP BY ALL
)
SELECT visits.*, coalesce(found_numbers, 0) AS found_numbers, coalesce(length, 0) AS longest_series,
    longest_series >= 10 AS scraping
FROM visits LEFT JOIN found USING (first_request_id) LEFT JOIN longest USING (first_request_id)
