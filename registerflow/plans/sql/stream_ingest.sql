SELECT application_number, file_name AS source_file, decision, date_range_start, date_range_end
FROM ${register_rows} JOIN ${filename_periods} USING (file_name)
QUALIFY row_number() OVER (PARTITION BY file_name, application_number ORDER BY page_no, table_no, row_no) = 1
