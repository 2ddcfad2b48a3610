SELECT partition_no, offset_no, module_name, source_id, record_id AS deleted_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY module_name, source_id ORDER BY turn) AS nth
    FROM changes
    WHERE op_name = 'delete'
)
LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY module_name, source_id ORDER BY record_no) AS nth FROM records
) USING (module_name, source_id, nth)
