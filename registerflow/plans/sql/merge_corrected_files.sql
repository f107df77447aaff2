WITH latest AS (
    FROM ${valid_document_rows}
    QUALIFY rank() OVER (PARTITION BY source_file ORDER BY extracted_at DESC, doc_id DESC) = 1
), edition AS (
    FROM latest
    QUALIFY row_number() OVER (PARTITION BY source_file, application_number ORDER BY page_no, table_no, row_no) = 1
)
SELECT application_number, source_file, decision, date_range_start, date_range_end, 'inserted' AS action
FROM edition ANTI JOIN decision_register USING (application_number, source_file)
UNION ALL
SELECT application_number, source_file, coalesce(edition.decision, held.decision), held.date_range_start, held.date_range_end,
    CASE WHEN edition.decision != held.decision THEN 'updated'
        WHEN edition.decision IS NULL AND source_file IN (SELECT source_file FROM edition) THEN 'deleted'
        ELSE 'unchanged' END
FROM decision_register AS held LEFT JOIN edition USING (application_number, source_file)
