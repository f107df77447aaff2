SELECT request_id, application_number,
    CASE WHEN bool_or(visible) THEN 'known' WHEN count(id) > 0 THEN 'not_yet' ELSE 'never' END AS state,
    count(*) FILTER (visible) AS visible_count, last(decision ORDER BY processed_date, id) FILTER (visible) AS decision,
    if(state = 'not_yet', min(epoch_us(processed_date) - epoch_us(requested_at)) // 1000000, NULL) AS wait_seconds
FROM (
    SELECT *, processed_date <= requested_at AS visible
    FROM ${classified_requests} LEFT JOIN decision_register USING (application_number) WHERE status = 'ok'
)
GROUP BY request_id, application_number
