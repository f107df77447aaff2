WITH points AS (SELECT *, row_number() OVER (ORDER BY date_range_start NULLS LAST, label) AS place FROM ${weekly_by_label}),
coverage AS ${date_coverage}
SELECT coalesce(list(label ORDER BY place), []) AS labels,
    coalesce(list(points.total_applications ORDER BY place), []) AS total_applications,
    coalesce(list(points.refused_count ORDER BY place), []) AS refused_count,
    coalesce(list(points.refusal_rate ORDER BY place), []) AS refusal_rate,
    coalesce(sum(points.total_applications), 0)::BIGINT AS total_apps,
    coalesce(sum(points.refused_count), 0)::BIGINT AS total_refused,
    coalesce(round_even(avg(points.refusal_rate) * 10, 0) / 10, 0) AS avg_refusal_rate,
    (SELECT start_date FROM coverage) AS start_date, (SELECT end_date FROM coverage) AS end_date
FROM points
