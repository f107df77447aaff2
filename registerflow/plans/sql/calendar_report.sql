WITH spread AS (
    SELECT *, 'month' AS level, strftime(date_range_start, '%Y-%m') AS period,
        strftime(date_range_start - INTERVAL 1 YEAR, '%Y-%m') AS year_before
    FROM decision_register WHERE date_range_start IS NOT NULL
    UNION ALL SELECT *, 'year', strftime(date_range_start, '%Y'), strftime(date_range_start - INTERVAL 1 YEAR, '%Y')
    FROM decision_register WHERE date_range_start IS NOT NULL
    UNION ALL SELECT *, 'undated', 'undated', NULL FROM decision_register WHERE date_range_start IS NULL
    UNION ALL SELECT *, 'all', 'all', NULL FROM decision_register
), periods AS (
    SELECT period, level, year_before, count(*) AS total_applications,
        count(DISTINCT application_number) AS distinct_applications,
        count(*) FILTER (decision = 'Refused') AS refused_count, 100 * refused_count / total_applications AS refusal_rate
    FROM spread GROUP BY period, level, year_before
)
SELECT periods.* EXCLUDE year_before, earlier.total_applications AS total_year_before,
    earlier.refusal_rate AS rate_year_before
FROM periods LEFT JOIN periods AS earlier ON earlier.period = periods.year_before
