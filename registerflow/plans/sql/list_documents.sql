WITH named AS (SELECT * FROM held_files WHERE file_name LIKE '%.pdf' AND file_name NOT LIKE '%/%')
SELECT named.*, row_number() OVER (ORDER BY date_range_start NULLS LAST, file_name) AS load_order
FROM named JOIN ${with_name_period} USING (file_name)
