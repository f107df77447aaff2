SELECT DISTINCT run_id, url, strftime(started_at, '%Y-%U') AS week_key,
    CASE WHEN download_code = 0 AND parse_code = 0 THEN 'loaded'
        WHEN download_code = 0 AND parse_code IS NOT NULL THEN 'parse_failed'
        WHEN download_code = 0 OR download_code IS NULL THEN 'stopped'
        WHEN download_code = 2 THEN 'nothing_new' ELSE 'download_failed' END AS outcome,
    CASE WHEN outcome LIKE '%failed' THEN 1 WHEN outcome != 'stopped' THEN 0 END AS exit_code
FROM run_log
