SELECT *, first(decision) OVER in_order AS kept_decision, decision != kept_decision AS conflicts
FROM ${register_rows}
WINDOW in_order AS (PARTITION BY file_name, application_number ORDER BY page_no, table_no, row_no)
QUALIFY row_number() OVER in_order > 1
