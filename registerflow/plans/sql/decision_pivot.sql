SELECT date_range_start, date_range_end,
    coalesce(max(records) FILTER (decision = 'Approved'), 0) AS approved,
    coalesce(max(records) FILTER (decision = 'Refused'), 0) AS refused,
    coalesce(max(records) FILTER (decision = 'N/A'), 0) AS not_available,
    coalesce(list({'decision': decision, 'records': records} ORDER BY decision)
        FILTER (decision NOT IN ('Approved', 'Refused', 'N/A')), []) AS other_decisions
FROM (SELECT date_range_start, date_range_end, decision, count(*) AS records FROM decision_register GROUP BY ALL)
GROUP BY date_range_start, date_range_end
