SELECT requested_module, table_name, write_name, count(*) FILTER (request_kind = 'get') AS gets,
    count(*) FILTER (request_kind <> 'get') AS writes
FROM requests
WHERE requested_module <> ''
GROUP BY ALL
