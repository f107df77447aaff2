WITH bodies AS (
    SELECT url AS abs_url, content FROM file_responses WHERE http_status < 400 AND content IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at, response_id) = 1
)
SELECT file_name, page_id, abs_url,
    CASE WHEN content IS NOT NULL THEN 'saved' WHEN abs_url IN (SELECT url FROM file_responses) THEN 'failed'
        ELSE 'no_response' END AS status,
    octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM ${stream_new_files} LEFT JOIN bodies USING (abs_url)
