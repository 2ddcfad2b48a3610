SELECT module_name, source_id, record_id AS target_id, count(*) OVER lookup AS match_count,
    record_no = min(record_no) OVER lookup AS is_first
FROM records SEMI JOIN changes USING (module_name, source_id)
WINDOW lookup AS (PARTITION BY module_name, source_id)
