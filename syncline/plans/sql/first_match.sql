SELECT module_name, source_id, arg_min(record_id, record_no) AS target_id
FROM records SEMI JOIN changes USING (module_name, source_id)
GROUP BY ALL
