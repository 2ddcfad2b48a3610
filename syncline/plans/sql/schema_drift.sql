SELECT module_name, field_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind)
    END AS json_type,
    count(*) AS changes, min(modified_at) AS first_seen, max(modified_at) AS last_seen,
    list_contains(field_names, field_name) AS is_described,
    coalesce(list_contains(copied_fields, field_name), false) AS is_copied
FROM (
    SELECT *, unnest(json_keys(record)) AS field_name, unnest(json_type(record, '$.*')) AS kind
    FROM journal
    WHERE NOT is_deleted
)
JOIN modules USING (module_name)
GROUP BY ALL
