WITH source AS (
    SELECT *, record_id AS source_id FROM current_rows JOIN modules USING (module_name)
    WHERE key_field IS NOT NULL AND record_id <> ''
), target AS (
    SELECT module_name, source_id, count(*) AS copies, arg_min(record_id, record_no) AS target_id,
        arg_min(record, record_no) AS stored
    FROM records
    WHERE source_id <> ''
    GROUP BY ALL
), paired AS (
    SELECT *, [
        name FOR name IN list_sort(copied_fields)
        IF name NOT IN (key_field, 'assigned_user_id') AND (record ->> name) IS DISTINCT FROM (stored ->> name)
    ] AS differing
    FROM source FULL JOIN target USING (module_name, source_id)
)
SELECT module_name, source_id,
    CASE
        WHEN seq IS NULL THEN 'unknown'
        WHEN is_deleted THEN if(copies IS NULL, 'gone', 'undeleted')
        WHEN record IS NULL THEN 'unreadable'
        WHEN copies IS NULL THEN 'missing'
        WHEN copies > 1 THEN 'duplicate'
        ELSE if(len(differing) > 0, 'stale', 'equal')
    END AS verdict,
    coalesce(copies, 0) AS copies, target_id,
    if(verdict = 'stale', array_to_string(differing, ','), NULL) AS stale_fields
FROM paired
