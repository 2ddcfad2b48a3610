SELECT id_prefix, module_name, coalesce(is_subscribed, false) AS is_subscribed, count(seq) AS changes,
    count(*) FILTER (is_deleted) AS deletes, count(DISTINCT record_id) AS record_ids
FROM (SELECT *, split_part(record_id, 'x', 1) AS id_prefix FROM source_changes)
FULL JOIN modules USING (id_prefix)
GROUP BY ALL
