WITH runs AS (
    SELECT min(sync_no) AS first_sync_no, max(sync_no) AS last_sync_no, count(*) AS failed_polls,
        arg_min(polled_at, sync_no) AS started_at, next_good
    FROM (SELECT *, min(sync_no) FILTER (is_good) OVER (ORDER BY sync_no DESC) AS next_good FROM polls)
    WHERE NOT is_good
    GROUP BY next_good
)
SELECT runs.* EXCLUDE (next_good), polled_at AS recovered_at,
    if(next_good IS NULL, NULL,
        coalesce(len(result -> '$.updated[*]'), 0) + coalesce(len(result -> '$.deleted[*]'), 0)) AS backlog
FROM runs
LEFT JOIN polls ON sync_no = next_good
