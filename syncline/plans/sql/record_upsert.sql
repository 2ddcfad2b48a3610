WITH matched AS (
    SELECT command_no, holders,
        coalesce(holder, 'new:' || min(command_no) OVER (PARTITION BY module_name, search_on, search_text)) AS record_id
    FROM commands
    LEFT JOIN (
        SELECT module_name, field_name AS search_on, field_value AS search_text, min(record_id) AS holder,
            count(*) AS holders
        FROM record_fields
        GROUP BY ALL
    ) USING (module_name, search_on, search_text)
    WHERE op_name = 'upsert' AND search_text IS NOT NULL
), sent AS (
    SELECT module_name, matched.record_id, field_name, field_value, command_no
    FROM command_fields JOIN matched USING (command_no)
    WHERE coalesce(holders, 0) <= 1
)
SELECT module_name, record_id AS record_ref, field_name, field_value
FROM (SELECT * FROM sent UNION ALL BY NAME SELECT * FROM record_fields SEMI JOIN sent USING (module_name, record_id))
QUALIFY row_number() OVER (PARTITION BY module_name, record_id, field_name ORDER BY command_no DESC NULLS LAST) = 1
    AND field_value IS NOT NULL
