SELECT decision, count(*) AS records, (SELECT count(*) FROM decision_register) AS total_records
FROM decision_register GROUP BY decision
