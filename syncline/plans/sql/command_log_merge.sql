WITH fates AS (
    SELECT module_name, named_id AS record_id, bool_or(op_name = 'delete') AS is_deleted,
        max(command_no) FILTER (op_name = 'update') AS replaced_by
    FROM commands
    GROUP BY ALL
), stored AS (
    SELECT module_name, record_id, field_name, field_value
    FROM (
        SELECT * FROM command_fields SEMI JOIN records USING (module_name, record_id)
        WHERE op_name IN ('update', 'revise')
        UNION ALL BY NAME
        SELECT * FROM record_fields
    )
    LEFT JOIN fates USING (module_name, record_id)
    WHERE is_deleted IS NOT TRUE AND (replaced_by IS NULL OR command_no >= replaced_by)
    QUALIFY row_number() OVER (PARTITION BY module_name, record_id, field_name ORDER BY command_no DESC NULLS LAST) = 1
)
SELECT module_name, record_id AS record_ref, field_name, field_value
FROM (
    SELECT * FROM stored
    UNION ALL
    SELECT module_name, 'new:' || command_no, field_name, field_value FROM command_fields WHERE op_name = 'create'
)
WHERE field_value IS NOT NULL
