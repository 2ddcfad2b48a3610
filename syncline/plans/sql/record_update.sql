SELECT record_id, field_name, module_name, field_value, command_no
FROM command_fields SEMI JOIN records USING (module_name, record_id)
WHERE field_value IS NOT NULL AND command_no IN (
    SELECT max(command_no) FROM commands WHERE op_name = 'update' GROUP BY module_name, named_id
)
