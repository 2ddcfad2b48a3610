SELECT seq, record_id, module_name, op_name FROM journal WHERE is_subscribed
