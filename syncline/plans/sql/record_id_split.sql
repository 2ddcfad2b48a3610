SELECT DISTINCT record_id, split_part(record_id, 'x', 1) AS id_prefix,
    try_cast(regexp_extract(split_part(record_id, 'x', 2), '^[0-9]{1,18}$') AS BIGINT) AS record_no, module_name
FROM journal
