SELECT save.partition_no AS save_partition, save.offset_no AS save_offset, signed.partition_no AS signed_partition,
    signed.offset_no AS signed_offset, save.requested_module AS module_name,
    (epoch_us(signed.sent_at) - epoch_us(save.sent_at)) // 1000 AS wait_ms
FROM requests save JOIN requests signed USING (msg_key, msg_value)
WHERE save.topic = 'save_topic' AND signed.topic = 'signed_topic'
    AND save.request_key IS NOT NULL AND save.element IS NOT NULL
    AND signed.sent_at BETWEEN save.sent_at AND save.sent_at + INTERVAL 1 HOUR
