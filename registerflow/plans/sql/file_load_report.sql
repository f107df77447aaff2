WITH counts AS (
    SELECT file_name, count(*) AS rows_read, count(*) - count(application_number) AS rows_dropped,
        count(DISTINCT application_number) AS rows_added
    FROM (SELECT DISTINCT file_name, page_no, table_no, row_no FROM extracted_rows) NATURAL LEFT JOIN ${register_rows}
    GROUP BY file_name
)
SELECT file_name, date_range_start, row_number() OVER in_order AS load_order, rows_read, rows_dropped,
    rows_read - rows_dropped - rows_added AS rows_ignored, rows_added,
    (sum(rows_added) OVER in_order)::BIGINT AS running_total
FROM counts JOIN ${filename_periods} USING (file_name)
WINDOW in_order AS (ORDER BY date_range_start NULLS LAST, file_name)
