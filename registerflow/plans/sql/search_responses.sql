SELECT request_id, count(id) > 0 AS success,
    CASE WHEN status = 'empty' THEN '请输入申请号' WHEN status = 'non_numeric' THEN '申请号应为数字'
        WHEN status = 'invalid' THEN '查询时发生错误' WHEN count(id) = 0 THEN '未找到申请号 ' || stripped || ' 的记录' END AS message,
    count(id) AS result_count,
    coalesce(list({'application_number': application_number, 'decision': decision, 'week': label,
            'source_file': source_file, 'processed_date': processed_date}
        ORDER BY date_range_start NULLS LAST, source_file) FILTER (id IS NOT NULL), []) AS results
FROM ${classified_requests} LEFT JOIN ${labelled_register} USING (application_number)
GROUP BY request_id, status, stripped
