SELECT topic, partition_no, offset_no, request_kind FROM requests
