WITH RECURSIVE pairs AS MATERIALIZED ${overlapping_files},
edges AS (SELECT file_a, file_b FROM pairs UNION ALL SELECT file_b, file_a FROM pairs),
reached AS (
    SELECT DISTINCT source_file, source_file AS kin FROM decision_register
    UNION SELECT source_file, file_b FROM reached JOIN edges ON file_a = kin
)
SELECT source_file, min(kin) AS family, count(*) AS family_size, last(kin ORDER BY loaded_at, kin) AS latest_file
FROM reached
JOIN (SELECT source_file AS kin, max(processed_date) AS loaded_at FROM decision_register GROUP BY ALL) USING (kin)
GROUP BY source_file
