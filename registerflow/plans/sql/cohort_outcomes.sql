WITH applications AS (
    SELECT date_trunc('month', min(date_range_start))::DATE AS cohort_month,
        list(decision ORDER BY date_range_start, processed_date, id) AS decisions
    FROM decision_register WHERE date_range_start IS NOT NULL GROUP BY application_number
)
SELECT cohort_month, count(*) AS applications, count(*) FILTER (decisions[1] = 'Refused') AS first_refused,
    count(*) FILTER (decisions[-1] = 'Refused') AS finally_refused,
    count(*) FILTER (decisions[1] = 'Refused' AND decisions[-1] = 'Approved') AS overturned,
    count(*) FILTER (len(decisions) > 1) AS relisted
FROM applications GROUP BY cohort_month
