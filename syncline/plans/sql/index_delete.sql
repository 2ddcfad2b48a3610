SELECT op_no, index_name, doc_id,
    if(doc_json IS NOT NULL AND op_no = min(op_no) OVER (PARTITION BY index_name, doc_id), 'deleted', 'not_found')
        AS outcome
FROM (
    SELECT op_no, coalesce(index_name, 'ticket_access_information') AS index_name, doc_id
    FROM index_operations
    WHERE op_name = 'delete'
)
LEFT JOIN index_documents USING (index_name, doc_id)
