WITH raw AS (SELECT DISTINCT *, app_number AS raw_text FROM search_requests)
SELECT *, number AS application_number,
    CASE WHEN coalesce(stripped, '') = '' THEN 'empty' WHEN digits IS NULL THEN 'non_numeric'
        WHEN number IS NULL THEN 'invalid' ELSE 'ok' END AS status
FROM ${with_digits}
