SELECT message_no, coalesce(topic, 'simple_topic') AS topic, coalesce(msg_key, 'default_key') AS msg_key,
    coalesce(msg_value, 'default_value') AS msg_value, if(topic = '', 'empty_topic', NULL) AS reason
FROM outbox_messages
