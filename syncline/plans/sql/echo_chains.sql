WITH RECURSIVE linked AS (
    SELECT child.module_name, child.record_id, child.source_id, parent.record_id AS parent_id
    FROM records child
    LEFT JOIN records parent ON parent.module_name = child.module_name AND parent.record_id = child.source_id
), descent AS (
    SELECT module_name, record_id, record_id AS root_id, 0::BIGINT AS depth, source_id AS origin_id
    FROM linked
    WHERE parent_id IS NULL
    UNION ALL
    SELECT l.module_name, l.record_id, d.root_id, d.depth + 1, d.origin_id
    FROM descent d JOIN linked l ON l.module_name = d.module_name AND l.parent_id = d.record_id
)
SELECT record_id, module_name, root_id, depth, origin_id, root_id IS NULL AS in_loop
FROM linked LEFT JOIN descent USING (module_name, record_id)
WHERE parent_id IS NOT NULL
