WITH named AS (SELECT file_name FROM extracted_rows)
SELECT * FROM ${with_name_period}
