SELECT topic, partition_no, offset_no, request_kind, table_name, write_name, op_name, is_ticket, user_id
FROM requests
WHERE requested_module <> ''
