WITH kept AS (
    SELECT *, if(op_name = 'update', [record ->> name FOR name IN coalesce(copied_fields, [])], NULL) AS texts
    FROM changes JOIN modules USING (module_name)
    QUALIFY op_name = 'delete'
        OR texts IS DISTINCT FROM lag(texts) OVER (PARTITION BY module_name, source_id ORDER BY turn)
)
SELECT partition_no, offset_no, module_name, source_id, op_name,
    coalesce(lead(turn) OVER (PARTITION BY module_name, source_id ORDER BY turn) - 1, turns) - turn AS absorbed
FROM kept
