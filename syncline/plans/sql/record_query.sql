SELECT record_id, created_at, record_json
FROM records
WHERE module_name = 'Contacts' AND (record ->> 'assigned_user_id') = '19x1' AND (
    (record ->> 'lastname') LIKE 'O''%'
    OR (record ->> 'email') LIKE '%@mail_.example'
    OR (record ->> 'phone') = '+999 400 1000000'
)
