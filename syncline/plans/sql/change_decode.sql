SELECT partition_no, offset_no, status, op_name, module_name, source_id FROM decoded
