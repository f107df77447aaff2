WITH fetches AS (SELECT page_id, url, fetched_at, list(DISTINCT file_name) AS names FROM ${page_links} GROUP BY ALL),
compared AS (SELECT *, lag(names, 1, []) OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS earlier FROM fetches)
SELECT page_id, file_name, url, fetched_at, if(list_contains(names, file_name), 'added', 'removed') AS change
FROM (SELECT *, unnest(names || earlier) AS file_name FROM compared)
WHERE list_contains(names, file_name) != list_contains(earlier, file_name)
