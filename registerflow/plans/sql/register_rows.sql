WITH table_rows AS (SELECT DISTINCT * FROM extracted_rows)
SELECT file_name, page_no, table_no, row_no, application_number, decision FROM ${with_verdict} WHERE reason IS NULL
