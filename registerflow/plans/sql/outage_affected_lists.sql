WITH lists AS (
    SELECT source_file, date_range_start, date_range_end, publisher AS url, count(*) AS records
    FROM ${published_register} WHERE date_range_start <= date_range_end GROUP BY ALL
), pairs AS (
    SELECT *, greatest(first_started_at, date_range_start::TIMESTAMP) AS begins,
        least(coalesce(recovered_at, (SELECT max(started_at) FROM run_log)), date_range_end + INTERVAL 1 DAY) AS ends
    FROM ${run_failure_streaks} JOIN lists USING (url)
)
SELECT first_run_id, source_file, date_range_start, date_range_end, url, records,
    (epoch_us(ends) - epoch_us(begins)) / 1e6 AS overlap_seconds
FROM pairs WHERE begins < ends
