WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY application_number ORDER BY date_range_start NULLS LAST, source_file) AS place
    FROM ${labelled_register} SEMI JOIN ${classified_requests} USING (application_number)
)
SELECT application_number, (place + 19) // 20 AS page,
    list({'application_number': application_number, 'decision': decision, 'week': label,
        'source_file': source_file, 'processed_date': processed_date} ORDER BY place) AS results
FROM numbered GROUP BY application_number, page
