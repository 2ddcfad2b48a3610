SELECT partition_no, offset_no, module_name, source_id, sent_at, msg_key, msg_value
FROM changes
QUALIFY turn IN (turns, max(turn) FILTER (op_name = 'delete') OVER (PARTITION BY module_name, source_id))
