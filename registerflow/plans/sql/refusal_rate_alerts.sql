WITH weeks AS (
    SELECT publisher, date_trunc('week', date_range_start)::DATE AS week_start,
        count(*) AS n, count(*) FILTER (decision = 'Refused') AS r
    FROM ${published_register} GROUP BY ALL
), compared AS (
    SELECT weeks.*, sum(earlier.r) / sum(earlier.n) AS p
    FROM weeks JOIN weeks AS earlier
        ON earlier.publisher = weeks.publisher AND weeks.week_start - earlier.week_start BETWEEN 7 AND 84
    GROUP BY ALL HAVING sum(earlier.n) >= 100
)
SELECT publisher, week_start, n AS total_applications, r AS refused_count, p AS baseline_share,
    (r - n * p) / sqrt(n * p * (1 - p)) AS z_score
FROM compared WHERE p > 0 AND p < 1 AND abs(z_score) >= 3
