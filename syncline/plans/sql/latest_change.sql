SELECT module_name, source_id, op_name, sent_at, partition_no, offset_no, msg_value, turns AS changes,
    bool_or(op_name = 'delete') OVER (PARTITION BY module_name, source_id) AS any_delete
FROM changes
QUALIFY turn = turns
