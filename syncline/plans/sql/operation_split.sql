SELECT partition_no, offset_no, status AS action, module_name, source_id FROM changes
