SELECT DISTINCT log_name, topic, partition_no, offset_no,
    regexp_replace(
        format(
            'Topic - {}, Partition - {}, Key: {}, Value: {}', topic, partition_no,
            regexp_replace(coalesce(msg_key, 'null'), '("sessionID" *: *")[^"]*', '\1***', 'g'),
            coalesce(msg_value, 'null')
        ),
        '[\r\n]', ' ', 'g'
    ) AS trace_line
FROM logs
WHERE topic IN ('simple_topic', 'first_topic', 'get_topic', 'save_topic')
