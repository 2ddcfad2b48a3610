SELECT sync_no, row_number() OVER (PARTITION BY sync_no ORDER BY op_name = 'delete', entry_no)::INTEGER AS send_no,
    op_name, record_id
FROM poll_changes
