SELECT application_number, source_file, decision, date_range_start, date_range_end,
    count(*) OVER same_number AS listings, count(DISTINCT decision) OVER same_number > 1 AS disputed
FROM decision_register WINDOW same_number AS (PARTITION BY application_number)
QUALIFY row_number() OVER (same_number ORDER BY date_range_start DESC NULLS LAST, processed_date DESC, id DESC) = 1
