WITH pairs AS (
    SELECT *, lag(if(is_deleted, NULL, record)) OVER (PARTITION BY record_id ORDER BY seq) AS previous
    FROM journal
    WHERE is_deleted OR record IS NOT NULL
    QUALIFY NOT is_deleted AND previous IS NOT NULL
)
SELECT seq, field_name, record_id, modified_at, previous ->> field_name AS old_value,
    record ->> field_name AS new_value
FROM (SELECT *, unnest(list_distinct(json_keys(previous) || json_keys(record))) AS field_name FROM pairs)
WHERE field_name <> 'modifiedtime' AND old_value IS DISTINCT FROM new_value
