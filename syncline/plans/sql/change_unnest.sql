SELECT sync_no, op_name, entry_no, record_id, change_no = max(change_no) OVER (PARTITION BY record_id) AS is_final,
    change_no
FROM (SELECT *, row_number() OVER (ORDER BY sync_no, op_name = 'delete', entry_no) AS change_no FROM poll_changes)
