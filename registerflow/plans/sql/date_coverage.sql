SELECT min(date_range_start) AS min_date, max(date_range_end) AS max_date,
    CASE WHEN min_date IS NULL THEN '暂无数据' WHEN max_date IS NULL THEN '数据解析中'
        ELSE strftime(min_date, '%Y年%m月%d日') END AS start_date,
    if(min_date IS NULL OR max_date IS NULL, start_date, strftime(max_date, '%Y年%m月%d日')) AS end_date,
    start_date || ' 至 ' || end_date AS range_text
FROM decision_register
