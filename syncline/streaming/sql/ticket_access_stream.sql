SELECT ticket ->> 'barcode' AS barcode, call_no, ticket ->> 'id' AS record_id, ticket ->> 'event_id' AS event_id,
    ticket ->> 'holder' AS holder, ticket ->> 'status' AS status, count(*) OVER (PARTITION BY barcode) AS times_issued
FROM (SELECT *, body -> 'result' AS ticket FROM calls)
WHERE topic IN ('save_topic', 'signed_topic') AND module_name IN ('orderTickets', 'orderAbbonamenti')
    AND outcome = 'ok' AND barcode <> ''
QUALIFY call_no = max(call_no) OVER (PARTITION BY barcode)
