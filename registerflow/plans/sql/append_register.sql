SELECT application_number, source_file, decision, date_range_start, date_range_end, false AS is_new
FROM decision_register
UNION ALL
SELECT application_number, source_file, decision, date_range_start, date_range_end, true
FROM ${valid_document_rows} ANTI JOIN decision_register USING (application_number, source_file)
QUALIFY row_number() OVER (
    PARTITION BY application_number, source_file ORDER BY extracted_at, doc_id, page_no, table_no, row_no) = 1
