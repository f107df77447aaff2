WITH table_rows AS (
    SELECT file_name, page_no, table_no, row_no,
        CASE WHEN reason = 'no_number' THEN 'shifted' WHEN lost_record THEN 'header_word' ELSE 'broken_number' END AS repair,
        [regexp_replace(rest[1], '[\s\v\x{85}\p{Z},\p{Cf}]', '', 'g'), rest[2]] AS cells
    FROM (SELECT *, if(reason = 'no_number', cells[2:], cells) AS rest FROM ${rejected_rows}) WHERE len(rest) >= 2
), listed AS (SELECT DISTINCT file_name, application_number, true AS found FROM ${register_rows})
SELECT file_name, page_no, table_no, row_no, application_number, decision, repair, found IS NOT NULL AS already_listed
FROM ${with_verdict} LEFT JOIN listed USING (file_name, application_number)
WHERE application_number IS NOT NULL
