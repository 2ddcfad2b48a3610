WITH neighbours AS (
    SELECT log_name, topic, partition_no, offset_no, count(*) AS copies,
        coalesce(offset_no - lag(offset_no) OVER log - 1, 0) AS skipped, sent_at < lag(sent_at) OVER log AS is_reversal
    FROM logs
    GROUP BY log_name, topic, partition_no, offset_no, sent_at
    WINDOW log AS (PARTITION BY log_name, topic, partition_no ORDER BY offset_no)
)
SELECT log_name, topic, partition_no, count(*) AS messages, sum(copies - 1)::BIGINT AS redelivered,
    min(offset_no) AS first_offset, max(offset_no) AS last_offset, sum(skipped)::BIGINT AS missing_offsets,
    max(skipped) AS largest_gap, count(*) FILTER (is_reversal) AS clock_reversals,
    count(*) / sum(count(*)) OVER (PARTITION BY log_name, topic) AS topic_share
FROM neighbours
GROUP BY log_name, topic, partition_no
