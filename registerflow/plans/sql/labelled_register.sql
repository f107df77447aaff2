SELECT *,
    CASE WHEN date_range_start IS NULL OR date_range_end IS NULL
            THEN coalesce(date_range_start::TEXT, 'None') || ' 至 ' || coalesce(date_range_end::TEXT, 'None')
        WHEN month(date_range_start) = month(date_range_end)
            THEN strftime(date_range_start, '%-m月%-d日-') || strftime(date_range_end, '%-d日')
        ELSE strftime(date_range_start, '%-m月%-d日-') || strftime(date_range_end, '%-m月%-d日') END AS label
FROM decision_register
