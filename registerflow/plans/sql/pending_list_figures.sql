WITH decision_register AS (
    SELECT file_name, dated.date_range_start, dated.date_range_end, decision
    FROM ${filename_periods} AS dated LEFT JOIN ${stream_ingest} ON source_file = file_name
)
SELECT file_name, date_range_start, date_range_end, label, count(decision) AS records,
    count(*) FILTER (decision = 'Refused') AS refused_count,
    round_even(refused_count / nullif(records, 0) * 100 * 100, 0) / 100 AS refusal_rate
FROM ${labelled_register} GROUP BY file_name, date_range_start, date_range_end, label
