SELECT named ->> '$' AS case_ref, record ->> 'title' AS title, record ->> 'status' AS status,
    record ->> 'priority' AS priority, '19x1' AS assigned_user_id, count(*) OVER (PARTITION BY case_ref) AS replayed
FROM decoded
WHERE decoded.status = 'unconfigured' AND module_name = 'Cases' AND json_type(named) = 'VARCHAR' AND case_ref <> ''
    AND len(json_keys(record)) = list_unique(json_keys(record))
QUALIFY op_name = 'update'
    AND row_number() OVER (PARTITION BY case_ref ORDER BY sent_at DESC, partition_no DESC, offset_no DESC) = 1
