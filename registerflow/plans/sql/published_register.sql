SELECT decision_register.*, publisher
FROM decision_register LEFT JOIN (
    SELECT file_name AS source_file, first(url ORDER BY fetched_at, page_id) AS publisher
    FROM ${page_links} GROUP BY file_name
) USING (source_file)
