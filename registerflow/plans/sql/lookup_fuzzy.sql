-- Texts one slip apart become equal when at most one digit is removed from each.
WITH listed AS (
    SELECT application_number AS number, count(*) AS listings FROM decision_register WHERE number >= 0 GROUP BY ALL
), numbers AS (
    SELECT *, number::TEXT AS written FROM (
        FROM listed UNION SELECT number, 0 FROM ${classified_requests} ANTI JOIN listed USING (number) WHERE status = 'ok'
    )
), shortened AS (
    SELECT *, unnest([written[:kept] || written[kept + 2:] FOR kept IN range(len(written) + 1)]) AS rest FROM numbers
)
SELECT DISTINCT asked.number AS requested_number, held.number AS application_number,
    CASE WHEN len(asked.written) < len(held.written) THEN 'missing_digit'
        WHEN len(asked.written) > len(held.written) THEN 'extra_digit'
        WHEN levenshtein(asked.written, held.written) = 1 THEN 'wrong_digit' ELSE 'swapped_digits' END AS slip,
    held.listings
FROM shortened AS asked JOIN shortened AS held USING (rest)
WHERE asked.listings = 0 AND held.listings > 0 AND damerau_levenshtein(asked.written, held.written) = 1
