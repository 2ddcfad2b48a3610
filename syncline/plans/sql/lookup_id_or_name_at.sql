SELECT partition_no, offset_no, record_id, table_name, created_at, record_json
FROM requests JOIN records ON module_name = table_name AND created_at = asked_at
WHERE request_kind = 'get' AND reason IS NULL AND name_or_id IN (record_id, record ->> field_name)
