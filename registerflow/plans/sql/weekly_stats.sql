SELECT date_range_start, date_range_end, label, count(*) AS total_applications,
    count(*) FILTER (decision = 'Refused') AS refused_count, count(*) FILTER (decision = 'Approved') AS approved_count,
    round_even(refused_count / total_applications * 100 * 100, 0) / 100 AS refusal_rate,
    round_even(approved_count / total_applications * 100 * 100, 0) / 100 AS approval_rate
FROM ${labelled_register} GROUP BY date_range_start, date_range_end, label
