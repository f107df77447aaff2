WITH fragments AS (
    SELECT digits AS fragment, count(*) AS requests FROM ${classified_requests} WHERE status = 'ok' GROUP BY ALL
), substrings AS (
    SELECT DISTINCT number, unnest(flatten([
        [written[low:high] FOR high IN range(low, len(written) + 1)] FOR low IN range(1, len(written) + 1)])) AS fragment
    FROM (SELECT application_number AS number, application_number::TEXT AS written FROM decision_register)
)
SELECT fragment, requests, count(number) AS match_count,
    count(*) FILTER (starts_with(number::TEXT, fragment)) AS prefix_count,
    coalesce((list(number ORDER BY number) FILTER (number IS NOT NULL))[:10], []) AS first_matches
FROM fragments LEFT JOIN substrings USING (fragment) GROUP BY fragment, requests
