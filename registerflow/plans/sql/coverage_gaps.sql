WITH periods AS (
    SELECT DISTINCT publisher, date_range_start, date_range_end FROM ${published_register}
    WHERE publisher IS NOT NULL AND date_range_end - date_range_start BETWEEN 0 AND 31
), covered AS (
    SELECT DISTINCT publisher, unnest(generate_series(date_range_start, date_range_end, INTERVAL 1 DAY))::DATE AS date
    FROM periods
)
SELECT publisher, date + 1 AS gap_start, lead(date) OVER (PARTITION BY publisher ORDER BY date) - 1 AS gap_end,
    (gap_end - date)::INT AS gap_days
FROM covered QUALIFY gap_days > 0
