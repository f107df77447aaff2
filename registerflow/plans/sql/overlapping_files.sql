WITH members AS (SELECT *, count(*) OVER (PARTITION BY source_file) AS size FROM decision_register)
SELECT a.source_file AS file_a, b.source_file AS file_b, count(*) AS shared_numbers,
    count(*) / (a.size + b.size - count(*)) AS similarity, count(*) FILTER (a.decision != b.decision) AS changed_decisions
FROM members AS a JOIN members AS b ON a.application_number = b.application_number AND a.source_file < b.source_file
GROUP BY file_a, file_b, a.size, b.size HAVING similarity >= 0.5
