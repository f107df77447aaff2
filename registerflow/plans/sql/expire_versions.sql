WITH retention AS (
    SELECT max(committed_at) - INTERVAL 168 HOUR AS cutoff FROM table_versions
), versions AS (
    SELECT *, lead(committed_at) OVER (PARTITION BY table_name ORDER BY committed_at, version_id) AS replaced_at
    FROM table_versions
), uses AS (
    SELECT file_id, max(committed_at) AS last_named_at,
        bool_or(replaced_at IS NULL OR replaced_at > (FROM retention)) AS needed
    FROM version_files JOIN versions USING (version_id) GROUP BY file_id
)
SELECT file_id, path, size_bytes, if(last_named_at IS NULL, 'orphan', 'expired') AS reason, last_named_at
FROM data_files LEFT JOIN uses USING (file_id)
WHERE modified_at < (FROM retention) AND needed IS NOT TRUE
