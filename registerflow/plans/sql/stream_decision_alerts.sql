SELECT visitor_id, application_number, source_file, decision, processed_date, min(requested_at) AS first_requested_at
FROM ${classified_requests} JOIN decision_register USING (application_number)
WHERE visitor_id IS NOT NULL AND processed_date > requested_at AND processed_date <= requested_at + INTERVAL 720 HOUR
GROUP BY ALL
