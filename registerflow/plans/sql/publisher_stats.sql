SELECT publisher, count(DISTINCT source_file) AS files, count(*) AS total_applications,
    count(*) FILTER (decision = 'Refused') AS refused_count, 100 * refused_count / total_applications AS refusal_rate,
    min(date_range_start) AS first_date, max(date_range_end) AS last_date
FROM ${published_register} GROUP BY publisher
