SELECT request_id, source_file,
    CASE WHEN id IS NOT NULL THEN 'found' WHEN status = 'ok' THEN 'not_found' ELSE status END AS status,
    application_number, decision, label AS week
FROM ${classified_requests} LEFT JOIN ${labelled_register} USING (application_number)
