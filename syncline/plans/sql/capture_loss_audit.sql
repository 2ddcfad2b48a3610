WITH judged AS (
    SELECT *, coalesce(if(is_deleted, last_delete >= modified_at, has_update), false) AS is_delivered
    FROM (SELECT *, record_id AS source_id, strftime(modified_at, '%Y-%m-%d %H:%M:%S') AS stamp FROM journal)
    LEFT JOIN (
        SELECT DISTINCT module_name, source_id, record ->> 'modifiedtime' AS stamp, true AS has_update FROM changes
    ) USING (module_name, source_id, stamp)
    LEFT JOIN (
        SELECT module_name, source_id, max(sent_at) AS last_delete FROM changes WHERE op_name = 'delete' GROUP BY ALL
    ) USING (module_name, source_id)
    WHERE is_subscribed AND modified_at <= TIMESTAMP '2020-01-27'
)
SELECT seq, module_name, record_id, op_name, modified_at,
    bool_or(is_delivered) OVER (PARTITION BY record_id ORDER BY seq DESC) AS is_superseded
FROM judged
QUALIFY NOT is_delivered
