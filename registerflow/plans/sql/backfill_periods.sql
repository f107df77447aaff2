WITH named AS (SELECT source_file AS file_name FROM decision_register)
SELECT id, source_file, held.date_range_start AS old_start, held.date_range_end AS old_end,
    stated.date_range_start AS new_start, stated.date_range_end AS new_end
FROM decision_register AS held JOIN ${with_name_period} AS stated ON file_name = source_file
WHERE new_start IS NOT NULL AND (old_start IS DISTINCT FROM new_start OR old_end IS DISTINCT FROM new_end)
