WITH lags AS (
    SELECT date_trunc('month', max(date_range_end))::DATE AS month_start,
        (modified_at::DATE - max(date_range_end))::INT AS download_days,
        (epoch_us(min(processed_date)) - epoch_us(modified_at)) / 1e6 AS load_seconds
    FROM decision_register JOIN held_files ON file_name = source_file
    GROUP BY source_file, modified_at HAVING max(date_range_end) IS NOT NULL
)
SELECT month_start, count(*) AS files,
    list(download_days ORDER BY download_days)[(count(*) + 1) // 2] AS median_download_days,
    list(download_days ORDER BY download_days)[(19 * count(*) + 19) // 20] AS p95_download_days,
    list(load_seconds ORDER BY load_seconds)[(count(*) + 1) // 2] AS median_load_seconds,
    count(*) FILTER (download_days > 7) AS late_files
FROM lags GROUP BY month_start
