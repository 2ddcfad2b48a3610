SELECT topic, partition_no, offset_no, request_key IS NOT NULL AS has_key, request_key ->> 'username' AS username,
    requested_module, user_id, name_or_id, field_name, date_text, len(json_keys(element))::INTEGER AS field_count
FROM requests
