SELECT requested_module, op_name, is_ticket, count(*) AS creates
FROM requests
WHERE requested_module <> '' AND request_kind = 'create'
GROUP BY ALL
