WITH demand AS (
    SELECT date_trunc('month', requested_at)::DATE AS month_start, application_number,
        count(DISTINCT visitor_id) AS visitors, count(*) AS requests
    FROM ${classified_requests} ANTI JOIN decision_register USING (application_number) WHERE status = 'ok' GROUP BY ALL
)
SELECT month_start,
    (row_number() OVER (PARTITION BY month_start ORDER BY visitors DESC, requests DESC, application_number))::INT AS place,
    application_number, visitors, requests
FROM demand QUALIFY place <= 20
