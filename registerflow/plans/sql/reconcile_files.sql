WITH links AS (SELECT DISTINCT file_name FROM ${page_links}),
documents AS (SELECT file_name FROM held_files WHERE file_name LIKE '%.pdf' AND file_name NOT LIKE '%/%'),
extractions AS (SELECT file_name FROM extracted_rows UNION SELECT file_name FROM extracted_docs WHERE error_text IS NULL),
loads AS (SELECT DISTINCT source_file AS file_name FROM decision_register)
SELECT *, CASE WHEN loaded AND held THEN 'ok' WHEN loaded THEN 'source_lost' WHEN extracted THEN 'not_loaded'
    WHEN held THEN 'not_extracted' ELSE 'not_downloaded' END AS state
FROM (
    SELECT file_name, file_name IN (FROM links) AS linked, file_name IN (FROM documents) AS held,
        file_name IN (FROM extractions) AS extracted, file_name IN (FROM loads) AS loaded
    FROM (FROM links UNION FROM documents UNION FROM extractions UNION FROM loads)
)
