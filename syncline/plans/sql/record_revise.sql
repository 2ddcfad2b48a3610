WITH sent AS (
    SELECT * FROM command_fields SEMI JOIN records USING (module_name, record_id) WHERE op_name = 'revise'
)
SELECT record_id, field_name, module_name, field_value, command_no
FROM (SELECT * FROM sent UNION ALL BY NAME SELECT * FROM record_fields SEMI JOIN sent USING (module_name, record_id))
QUALIFY row_number() OVER (PARTITION BY module_name, record_id, field_name ORDER BY command_no DESC NULLS LAST) = 1
