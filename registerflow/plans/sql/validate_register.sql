WITH findings AS (
    SELECT source_file, unnest([
        if(date_range_start IS NULL OR date_range_end IS NULL, 'undated', NULL),
        if(date_range_start > date_range_end, 'reversed_period', NULL),
        if(date_range_end - date_range_start > 31, 'long_period', NULL),
        if(date_range_end > processed_date::DATE, 'future_period', NULL),
        if(decision IN ('', 'N/A'), 'missing_decision', NULL),
        if(decision NOT IN ('', 'N/A', 'Approved', 'Refused'), 'unknown_decision', NULL)]) AS rule
    FROM decision_register
    UNION ALL
    SELECT source_file, 'contradicted' FROM decision_register AS one SEMI JOIN decision_register AS other
        ON one.application_number = other.application_number AND one.date_range_start = other.date_range_start
        AND one.date_range_end = other.date_range_end AND one.decision != other.decision
)
SELECT rule, count(source_file) AS bad_rows, count(DISTINCT source_file) AS bad_files
FROM (SELECT unnest(['undated', 'reversed_period', 'long_period', 'future_period', 'missing_decision',
    'unknown_decision', 'contradicted']) AS rule)
LEFT JOIN findings USING (rule) GROUP BY rule
