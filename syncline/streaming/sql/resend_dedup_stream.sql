WITH kept AS (
    SELECT *, row_number() OVER twins AS turn, count(*) OVER (PARTITION BY topic, msg_key, msg_value) AS turns
    FROM requests
    WHERE request_kind <> 'get'
    WINDOW twins AS (PARTITION BY topic, msg_key, msg_value ORDER BY sent_at, partition_no, offset_no)
    QUALIFY (sent_at <= lag(sent_at) OVER twins + INTERVAL 60 SECOND) IS NOT TRUE
)
SELECT topic, partition_no, offset_no, sent_at, msg_key, msg_value,
    coalesce(lead(turn) OVER (PARTITION BY topic, msg_key, msg_value ORDER BY turn) - 1, turns) - turn AS resends
FROM kept
