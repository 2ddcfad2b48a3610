SELECT topic, partition_no, offset_no, reason FROM requests
