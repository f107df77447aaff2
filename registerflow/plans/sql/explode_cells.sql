WITH paged AS (
    SELECT doc_id, file_name, generate_subscripts(doc_pages, 1)::INT AS page_no, unnest(doc_pages) AS page
    FROM extracted_docs WHERE error_text IS NULL
), tabled AS (
    SELECT * EXCLUDE page, generate_subscripts(page, 1)::INT AS table_no, unnest(page) AS grid FROM paged
)
SELECT * FROM (
    SELECT doc_id, page_no, table_no, generate_subscripts(grid, 1)::INT AS row_no, file_name, unnest(grid) AS cells
    FROM tabled
) WHERE len(cells) > 0
