WITH files AS (
    SELECT source_file, list_sort(list(DISTINCT application_number || ' ' || decision)) AS content,
        min(processed_date) AS loaded_at, count(*) AS records
    FROM decision_register GROUP BY source_file
)
SELECT source_file, first(source_file) OVER (PARTITION BY content ORDER BY loaded_at, source_file) AS original_file, records
FROM files QUALIFY source_file != original_file
