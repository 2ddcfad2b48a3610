SELECT partition_no, offset_no, record_id, table_name, record_id = name_or_id AS by_id, record_json
FROM requests
JOIN (
    SELECT *, unnest(list_distinct([record_id, record ->> field_name])) AS name_or_id
    FROM (
        SELECT *, module_name AS table_name, unnest(field_names) AS field_name
        FROM records JOIN modules USING (module_name)
    )
) USING (table_name, field_name, name_or_id)
WHERE request_kind = 'get' AND reason IS NULL AND asked_at IS NULL
