SELECT seq, 'first_topic' AS topic, json_object('operation', op_name, 'module', module_name)::VARCHAR AS msg_key,
    if(is_deleted, to_json(record_id)::VARCHAR, record_json) AS msg_value
FROM journal
WHERE is_subscribed AND (is_deleted OR record IS NOT NULL)
