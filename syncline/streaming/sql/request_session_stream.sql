WITH paused AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY user_id ORDER BY sent_at) + INTERVAL 30 MINUTE AS is_break
    FROM requests
    WHERE user_id <> ''
)
SELECT user_id, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) FILTER (request_kind = 'get') AS gets,
    count(*) FILTER (request_kind = 'create') AS creates, count(*) FILTER (request_kind = 'revise') AS revises
FROM (SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY user_id ORDER BY sent_at) AS session_no FROM paused)
GROUP BY user_id, session_no
