SELECT visitor_id, date_trunc('minute', requested_at) - to_minutes(range) AS window_start, count(*) AS requests,
    count(DISTINCT application_number) AS distinct_numbers
FROM ${classified_requests}, range(5)
WHERE visitor_id IS NOT NULL AND logged_at <= requested_at + INTERVAL 1 HOUR
GROUP BY visitor_id, window_start HAVING count(*) >= 20
