SELECT application_number, source_file, decision, date_range_start, date_range_end, processed_date,
    coalesce(strftime(date_range_start, '%Y'), 'undated') AS export_year
FROM decision_register
