SELECT seq, record_id, count(*) FILTER (NOT is_deleted) OVER history AS version_no, modified_at AS valid_from,
    lead(modified_at) OVER history AS valid_to, lead(seq) OVER history AS next_seq,
    lead(op_name) OVER history AS closed_by, next_seq IS NULL AS is_current
FROM journal
WINDOW history AS (PARTITION BY record_id ORDER BY seq)
QUALIFY NOT is_deleted
