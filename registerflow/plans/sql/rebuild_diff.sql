SELECT source_file, count(*) FILTER (held.decision IS NULL) AS rows_gained,
    count(*) FILTER (rebuilt.decision IS NULL) AS rows_lost,
    count(*) FILTER (held.decision != rebuilt.decision) AS rows_changed,
    count(*) FILTER (held.decision = rebuilt.decision) AS rows_same
FROM decision_register AS held FULL JOIN ${stream_ingest} AS rebuilt USING (application_number, source_file)
GROUP BY source_file
