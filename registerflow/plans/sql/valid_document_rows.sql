WITH table_rows AS (
    SELECT * FROM ${explode_cells} JOIN (SELECT doc_id, extracted_at FROM extracted_docs) USING (doc_id)
), named AS (SELECT file_name FROM extracted_docs)
SELECT application_number, file_name AS source_file, decision, date_range_start, date_range_end,
    extracted_at, doc_id, page_no, table_no, row_no
FROM ${with_verdict} JOIN ${with_name_period} USING (file_name)
WHERE reason IS NULL
