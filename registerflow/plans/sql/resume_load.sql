WITH stored AS (SELECT source_file AS file_name, count(*) AS records FROM decision_register GROUP BY ALL),
added AS (
    SELECT source_file AS file_name, count(*) AS records
    FROM ${stream_ingest} ANTI JOIN decision_register USING (application_number, source_file) GROUP BY ALL
)
SELECT file_name, coalesce(stored.records, 0) AS rows_before, coalesce(added.records, 0) AS rows_added,
    rows_before + rows_added AS rows_after,
    CASE WHEN rows_after = 0 THEN 'no_rows' WHEN rows_before = 0 THEN 'loaded' WHEN rows_added = 0 THEN 'complete'
        ELSE 'resumed' END AS state
FROM held_files LEFT JOIN stored USING (file_name) LEFT JOIN added USING (file_name)
WHERE file_name LIKE '%.pdf' AND file_name NOT LIKE '%/%'
