-- The period of each `file_name` in the including statement's table `named`.
WITH stems AS (
    SELECT DISTINCT file_name,
        regexp_replace(regexp_replace(file_name, '([^./]\.*)\.[^./]*$', '\1'), '(\d)(?:st|nd|rd|th)', '\1', 'g') AS stem
    FROM named
), forms AS (
    SELECT file_name,
        regexp_extract(stem, '(\d\d?)[-_\s\v]([A-Za-z]+)[-_\s\v]to[-_\s\v](\d\d?)[-_\s\v]([A-Za-z]+)[-_\s\v](\d{4})',
            ['d1', 'm1', 'd2', 'm2', 'y']) AS long,
        regexp_extract(stem, '(\d\d?)()[-_\s\v]to[-_\s\v](\d\d?)[-_\s\v]([A-Za-z]+)[-_\s\v](\d{4})',
            ['d1', 'm1', 'd2', 'm2', 'y']) AS short
    FROM stems
), parts AS (
    SELECT file_name, CASE WHEN long.y != '' THEN 1 WHEN short.y != '' THEN 2 END AS name_form,
        unnest(if(long.y != '', long, short)),
        [lower(monthname(make_date(2000, m, 1))) FOR m IN range(1, 13)] AS months
    FROM forms
), candidates AS (
    SELECT file_name, name_form, nullif(try_cast(y AS INT), 0) AS year_no,
        list_position(months, lower(if(name_form = 1, m1, m2))) AS first_month,
        list_position(months, lower(m2)) AS last_month,
        try(make_date(year_no, first_month, try_cast(d1 AS INT))) AS first_day,
        try(make_date(year_no, last_month, try_cast(d2 AS INT))) AS same_year,
        try(make_date(nullif(year_no + 1, 10000), last_month, try_cast(d2 AS INT))) AS next_year,
        CASE WHEN first_day > same_year THEN next_year WHEN first_day IS NOT NULL THEN same_year END AS last_day
    FROM parts
)
SELECT file_name, name_form, if(last_day IS NULL, NULL, first_day) AS date_range_start, last_day AS date_range_end,
    coalesce(last_day - first_day > 31, false) AS suspect_period
FROM candidates
