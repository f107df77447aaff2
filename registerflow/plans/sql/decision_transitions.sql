SELECT from_decision, decision AS to_decision, count(*) AS transitions, count(DISTINCT application_number) AS applications,
    avg(waited) AS mean_days, median(waited) AS median_days
FROM ${decision_timeline} WHERE waited IS NOT NULL GROUP BY ALL
