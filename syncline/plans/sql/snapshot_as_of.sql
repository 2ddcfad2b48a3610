SELECT record_id, module_name, seq, modified_at, record_json
FROM journal
WHERE is_subscribed AND modified_at <= TIMESTAMP '2020-01-27' AND (is_deleted OR record IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY modified_at DESC, seq DESC) = 1 AND NOT is_deleted
