SELECT page_id, url, coalesce(links, 0) AS link_count, coalesce(firsts, 0) AS new_count,
    CASE WHEN http_status IS NULL OR http_status >= 400 OR html IS NULL THEN 'error'
        WHEN link_count = 0 THEN 'no_links' WHEN new_count = 0 THEN 'nothing_new' ELSE 'new_files' END AS outcome,
    CASE outcome WHEN 'error' THEN 1 WHEN 'nothing_new' THEN 2 WHEN 'new_files' THEN 0 END AS result_code
FROM listing_pages
LEFT JOIN (SELECT page_id, count(*) AS links FROM ${page_links} GROUP BY page_id) USING (page_id)
LEFT JOIN (SELECT page_id, count(*) AS firsts FROM ${stream_new_files} GROUP BY page_id) USING (page_id)
