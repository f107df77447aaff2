SELECT date_trunc('week', date_range_start)::DATE AS week_start, count(*) AS total_applications,
    count(*) FILTER (decision = 'Refused') AS refused_count, count(*) FILTER (decision = 'Approved') AS approved_count,
    round_even(refused_count / total_applications * 100 * 100, 0) / 100 AS refusal_rate
FROM decision_register GROUP BY week_start
