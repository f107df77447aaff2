SELECT decision, count(*) AS records, if(lower(decision) = 'approved', 'approved', 'refused') AS display_class,
    if(decision = 'Approved', '✅ 申请获批', '❌ 申请被拒') AS display_text,
    decision != 'Approved' AND lower(decision) != 'refused' AS misleading
FROM decision_register GROUP BY decision
