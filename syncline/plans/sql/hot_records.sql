SELECT record_id, module_name, (sum(count(*)) OVER (PARTITION BY module_name))::BIGINT AS module_changes,
    count(*) AS estimated_changes
FROM journal
WHERE module_name IS NOT NULL
GROUP BY record_id, module_name
QUALIFY 500 * estimated_changes >= module_changes
