SELECT partition_no, offset_no, module_name, source_id, modified_at,
    max(modified_at) OVER (PARTITION BY module_name, source_id ORDER BY turn) AS newest_before, turn = turns AS is_last
FROM (
    SELECT *, try_strptime(record ->> 'modifiedtime', '%Y-%m-%d %H:%M:%S') AS parsed,
        if(strftime(parsed, '%Y-%m-%d %H:%M:%S') = (record ->> 'modifiedtime'), parsed, NULL) AS modified_at
    FROM changes
)
QUALIFY modified_at < newest_before
