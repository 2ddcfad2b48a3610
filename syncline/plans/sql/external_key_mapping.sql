SELECT module_name, source_id, field_name,
    CASE field_name WHEN key_field THEN source_id WHEN 'assigned_user_id' THEN '19x1' ELSE record ->> field_name END
        AS field_value,
    field_name = key_field AS is_key
FROM (
    SELECT *, unnest(list_distinct(list_concat(copied_fields, ['assigned_user_id', key_field]))) AS field_name
    FROM changes JOIN modules USING (module_name)
    WHERE turn = turns AND op_name = 'update'
)
