SELECT record_id, module_name, source_id, survivor_id, record_no = survivor_no AS is_kept, copies,
    len([
        name FOR name IN list_distinct(json_keys(record) || json_keys(survivor))
        IF (record ->> name) IS DISTINCT FROM (survivor ->> name)
    ])::INTEGER AS differing_fields
FROM records
JOIN (
    SELECT module_name, source_id, count(*) AS copies, min(record_no) AS survivor_no,
        arg_min(record_id, record_no) AS survivor_id, arg_min(record, record_no) AS survivor
    FROM records
    GROUP BY ALL
) USING (module_name, source_id)
WHERE source_id <> '' AND copies > 1
