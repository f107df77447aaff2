WITH table_rows AS (SELECT DISTINCT * FROM extracted_rows)
SELECT file_name, page_no, table_no, row_no, cells, reason,
    reason = 'header' AND len(cells) > 1 AND application_number IS NOT NULL AS lost_record
FROM ${with_verdict} WHERE reason IS NOT NULL
