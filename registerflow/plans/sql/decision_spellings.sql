SELECT decision, records, files,
    CASE WHEN levenshtein(letters, 'approved') <= 2 THEN 'Approved'
        WHEN levenshtein(letters, 'refused') <= 2 THEN 'Refused' END AS likely_decision,
    levenshtein(letters, lower(likely_decision))::INT AS edits
FROM (
    SELECT decision, count(*) AS records, count(DISTINCT source_file) AS files,
        lower(regexp_replace(decision, '[^A-Za-z]', '', 'g')) AS letters
    FROM decision_register WHERE decision NOT IN ('Approved', 'Refused', 'N/A') GROUP BY decision
)
