SELECT file_name, page_id, abs_url, fetched_at AS first_seen
FROM ${page_links} ANTI JOIN held_files USING (file_name)
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY fetched_at, page_id, pos) = 1
