WITH numbers AS (
    SELECT application_number::HUGEINT AS number, min(date_range_start) AS listed
    FROM decision_register WHERE date_range_start IS NOT NULL GROUP BY ALL
)
SELECT ((number - (number % 1000 + 1000) % 1000) // 1000)::BIGINT AS band, count(*) AS applications,
    min(listed) AS first_date, list(listed ORDER BY listed)[(count(*) + 1) // 2] AS half_date,
    list(listed ORDER BY listed)[(9 * count(*) + 9) // 10] AS most_date, max(listed) AS last_date
FROM numbers GROUP BY band
