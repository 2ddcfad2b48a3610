WITH net AS (
    SELECT module_name, source_id, arg_max(op_name, turn) AS op_name, arg_max(record, turn) AS record,
        bool_or(op_name = 'delete') AS any_delete
    FROM changes
    GROUP BY ALL
), matched AS (
    SELECT * FROM net
    LEFT JOIN (SELECT module_name, source_id, min(record_id) AS record_id, count(*) AS copies FROM records GROUP BY ALL)
        USING (module_name, source_id)
    WHERE coalesce(copies, 0) <= 1
), written AS (
    SELECT module_name, if(any_delete OR record_id IS NULL, 'new:' || source_id, record_id) AS record_id, field_name,
        CASE field_name WHEN key_field THEN source_id WHEN 'assigned_user_id' THEN '19x1' ELSE record ->> field_name END
            AS field_value
    FROM (
        SELECT *, unnest(list_distinct(list_concat(copied_fields, ['assigned_user_id', key_field]))) AS field_name
        FROM matched JOIN modules USING (module_name)
        WHERE op_name = 'update'
    )
), kept AS (
    SELECT * FROM record_fields
    ANTI JOIN (SELECT * FROM matched WHERE any_delete) USING (module_name, record_id)
    ANTI JOIN written USING (module_name, record_id, field_name)
    WHERE module_name IN (SELECT module_name FROM modules WHERE key_field IS NOT NULL)
)
SELECT module_name, record_id AS record_ref, field_name, field_value
FROM (FROM written UNION ALL FROM kept)
WHERE field_value IS NOT NULL
