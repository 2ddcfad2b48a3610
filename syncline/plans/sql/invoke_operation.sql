SELECT command_no,
    CASE
        WHEN (op_name IN ('create', 'upsert', 'update', 'revise', 'delete')) IS NOT TRUE THEN 'unknown_operation'
        WHEN module_name IS NULL THEN 'unknown_module'
        WHEN op_name <> 'delete' AND element IS NULL THEN 'bad_element'
        WHEN op_name = 'create' THEN 'created'
        WHEN op_name = 'upsert' THEN CASE
            WHEN search_text IS NULL THEN 'bad_search'
            WHEN holders IS NULL THEN 'created'
            ELSE if(holders = 1, 'updated', 'ambiguous')
        END
        WHEN is_stored THEN if(op_name = 'delete', 'deleted', 'updated')
        ELSE 'unknown_id'
    END AS outcome,
    outcome IN ('created', 'updated', 'deleted') AS is_success,
    if(outcome IN ('updated', 'deleted'), if(op_name = 'upsert', holder, named_id), NULL) AS target_id
FROM commands
LEFT JOIN (
    SELECT DISTINCT module_name, record_id AS named_id, true AS is_stored FROM records
) USING (module_name, named_id)
LEFT JOIN (
    SELECT module_name, field_name AS search_on, field_value AS search_text, min(record_id) AS holder,
        count(*) AS holders
    FROM record_fields
    GROUP BY ALL
) USING (module_name, search_on, search_text)
