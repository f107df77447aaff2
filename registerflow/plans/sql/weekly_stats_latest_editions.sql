WITH latest AS (SELECT * FROM decision_register WHERE source_file IN (SELECT latest_file FROM ${file_families}))
SELECT * FROM (WITH decision_register AS (FROM latest) SELECT * FROM ${weekly_stats})
