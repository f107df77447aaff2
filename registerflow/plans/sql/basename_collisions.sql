SELECT file_name, abs_url, kept_url, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    count(DISTINCT page_id) AS page_count
FROM (
    SELECT *, first(abs_url) OVER (PARTITION BY file_name ORDER BY fetched_at, page_id, pos) AS kept_url
    FROM ${page_links}
)
WHERE abs_url != kept_url GROUP BY ALL
