SELECT date_trunc('hour', sent_at) AS hour_start, coalesce(module_name, '') AS module_name,
    count(*) FILTER (status = 'upsert') AS upserts, count(*) FILTER (status = 'delete') AS deletes,
    count(*) FILTER (status = 'skipped') AS skipped,
    count(*) FILTER (status NOT IN ('upsert', 'delete', 'skipped')) AS quarantined
FROM decoded
GROUP BY 1, 2
