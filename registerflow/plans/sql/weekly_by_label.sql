WITH labelled AS ${labelled_register}
SELECT label, date_range_start, total_applications, refused_count,
    round_even(refused_count / total_applications * 100 * 100, 0) / 100 AS refusal_rate
FROM (SELECT DISTINCT label, date_range_start FROM labelled) JOIN (
    SELECT label, count(*) AS total_applications, count(*) FILTER (decision = 'Refused') AS refused_count
    FROM labelled GROUP BY label
) USING (label)
