SELECT seq, if(modified_at <= TIMESTAMP '2020-01-30', 1, 2) AS run_no, record_id, op_name, modified_at, record_json
FROM journal
WHERE modified_at > TIMESTAMP '2020-01-27'
