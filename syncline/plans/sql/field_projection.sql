SELECT partition_no, offset_no, module_name, field_name, record ->> field_name AS field_value
FROM (SELECT *, unnest(copied_fields) AS field_name FROM changes JOIN modules USING (module_name))
WHERE op_name = 'update'
