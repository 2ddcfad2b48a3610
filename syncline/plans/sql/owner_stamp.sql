SELECT topic, partition_no, offset_no, element ->> 'assigned_user_id' AS sent_owner, user_id AS stamped_owner
FROM requests
WHERE reason IS NULL AND request_kind <> 'get'
