WITH revised AS (
    SELECT module_name, record_id, field_name, field_value
    FROM request_fields SEMI JOIN records USING (module_name, record_id)
    WHERE request_kind = 'revise'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY module_name, record_id, field_name ORDER BY sent_at DESC, partition_no DESC, offset_no DESC
    )
)
SELECT module_name, record_id AS record_ref, field_name, field_value
FROM (
    SELECT * FROM revised
    UNION ALL
    SELECT * FROM record_fields ANTI JOIN revised USING (module_name, record_id, field_name)
    UNION ALL
    SELECT module_name, concat_ws('/', topic, partition_no, offset_no), field_name, field_value
    FROM request_fields
    WHERE request_kind = 'create'
)
WHERE field_value IS NOT NULL
