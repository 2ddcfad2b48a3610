SELECT record_id, mentions, seq IS NOT NULL AS is_found, seq, record_json
FROM (SELECT record_id, count(*) AS mentions FROM poll_changes GROUP BY ALL)
LEFT JOIN (SELECT * FROM current_rows WHERE NOT is_deleted AND record IS NOT NULL) USING (record_id)
