SELECT *, lag(decision) OVER in_order AS from_decision, date_range_start - lag(date_range_start) OVER in_order AS waited
FROM (
    SELECT * FROM decision_register WHERE date_range_start IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY application_number, date_range_start ORDER BY processed_date DESC, id DESC) = 1
)
WINDOW in_order AS (PARTITION BY application_number ORDER BY date_range_start)
