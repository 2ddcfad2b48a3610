WITH revises AS (
    SELECT DISTINCT module_name, record_id, sent_at, partition_no, offset_no
    FROM (SELECT *, table_name AS module_name, element ->> 'id' AS record_id FROM requests)
    SEMI JOIN records USING (module_name, record_id)
    WHERE request_kind = 'revise' AND reason IS NULL
), sent AS (
    SELECT *, [field_value] AS sent_value FROM request_fields WHERE request_kind = 'revise'
), names AS (
    SELECT module_name, record_id, field_name FROM sent
    UNION
    SELECT module_name, record_id, field_name FROM record_fields
), states AS (
    SELECT module_name, record_id, field_name, sent_at, partition_no, offset_no, stored.field_value AS stored_value,
        coalesce(last_value(sent_value IGNORE NULLS) OVER history, [stored.field_value])[1] AS current_value
    FROM revises
    JOIN names USING (module_name, record_id)
    LEFT JOIN sent USING (module_name, record_id, field_name, sent_at, partition_no, offset_no)
    LEFT JOIN record_fields stored USING (module_name, record_id, field_name)
    WINDOW history AS (PARTITION BY module_name, record_id, field_name ORDER BY sent_at, partition_no, offset_no)
)
SELECT partition_no, offset_no, field_name, record_id, current_value AS field_value,
    current_value IS DISTINCT FROM coalesce(lag([current_value]) OVER history, [stored_value])[1] AS is_changed
FROM states
WINDOW history AS (PARTITION BY module_name, record_id, field_name ORDER BY sent_at, partition_no, offset_no)
QUALIFY current_value IS NOT NULL
