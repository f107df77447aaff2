WITH chosen AS (
    SELECT date_range_start, date_range_end, refused_count AS period_refusals FROM ${weekly_stats}
    WHERE date_range_start IS NOT NULL AND date_range_end IS NOT NULL
    ORDER BY refused_count DESC, date_range_start, date_range_end LIMIT 5
)
SELECT date_range_start, date_range_end, source_file, count(*) AS total_applications,
    count(*) FILTER (decision = 'Refused') AS refused_count,
    round_even(refused_count / total_applications * 100 * 100, 0) / 100 AS refusal_rate,
    refused_count / nullif(period_refusals, 0) AS refusal_share
FROM decision_register JOIN chosen USING (date_range_start, date_range_end)
GROUP BY date_range_start, date_range_end, source_file, period_refusals
