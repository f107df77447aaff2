SELECT application_number, (row_number() OVER in_order)::INT AS version, decision, source_file,
    date_range_start AS valid_from, lead(date_range_start) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM ${decision_timeline} WHERE from_decision IS NULL OR from_decision != decision
WINDOW in_order AS (PARTITION BY application_number ORDER BY date_range_start)
