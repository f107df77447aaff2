-- The including statement's `table_rows`, each with its number and decision or the reason why it is dropped.
WITH raw AS (SELECT *, cells[1] AS raw_text FROM table_rows)
SELECT *, number AS application_number,
    CASE WHEN coalesce(cells[2], '') = '' THEN 'N/A'
        ELSE regexp_replace(cells[2], '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') END AS decision,
    CASE WHEN cells IS NULL OR len(cells) = 0 THEN 'empty_row'
        WHEN len([cell FOR cell IN cells IF regexp_matches(cell, 'Application Number|Decision')]) > 0 THEN 'header'
        WHEN len(cells) = 1 THEN 'one_cell'
        WHEN coalesce(stripped, '') = '' THEN 'no_number'
        WHEN digits IS NULL THEN 'not_digits'
        WHEN number IS NULL THEN 'too_large' END AS reason
FROM ${with_digits}
