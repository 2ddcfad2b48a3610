SELECT call_no, outcome,
    CASE
        WHEN outcome <> 'ok' THEN NULL
        WHEN json_type(body, 'result') = 'ARRAY' THEN json_array_length(body, 'result')
        ELSE if(json_type(body, 'result') <> 'NULL', 1, 0)
    END::INTEGER AS result_rows,
    if(outcome = 'refused', body ->> '$.error.code', NULL) AS error_code,
    if(outcome = 'refused', body ->> if(json_type(body, 'error') = 'VARCHAR', '$.error', '$.error.message'), NULL)
        AS error_message
FROM calls
