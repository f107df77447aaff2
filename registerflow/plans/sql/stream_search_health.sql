SELECT date_trunc('hour', requested_at) AS hour_start, count(*) FILTER (NOT late) AS requests,
    count(*) FILTER (NOT late AND status != 'ok') AS malformed,
    count(*) FILTER (NOT late AND status = 'ok' AND listed) AS found,
    count(*) FILTER (NOT late AND status = 'ok' AND NOT listed) AS not_found,
    count(DISTINCT visitor_id) FILTER (NOT late) AS visitors, count(*) FILTER (late) AS late_requests
FROM (
    SELECT *, logged_at > requested_at + INTERVAL 1 HOUR AS late,
        application_number IN (SELECT application_number FROM decision_register) AS listed
    FROM ${classified_requests}
)
GROUP BY hour_start
