SELECT request_id, source_file, label AS week,
    CASE WHEN decision = 'Approved' THEN '✅ 申请获批' WHEN id IS NOT NULL THEN '❌ 申请被拒'
        WHEN status = 'empty' THEN '请输入申请号' WHEN status = 'non_numeric' THEN '申请号应为数字'
        WHEN status = 'invalid' THEN '查询时发生错误' ELSE '未找到申请号 ' || stripped || ' 的记录' END AS line
FROM ${classified_requests} LEFT JOIN ${labelled_register} USING (application_number)
