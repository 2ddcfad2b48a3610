SELECT module_name, source_id, contact ->> 'firstname' AS firstname, contact ->> 'lastname' AS lastname,
    record ->> 'phone' AS phone, contact ->> 'email' AS email, contact ->> 'birthday' AS birthday,
    account ->> 'accountname' AS accountname, account ->> 'website' AS website, account ->> 'email1' AS email1,
    account ->> 'email2' AS email2, account ->> 'fax' AS fax, '19x1' AS assigned_user_id
FROM (
    SELECT *, if(module_name = 'Contacts', record, NULL) AS contact,
        if(module_name = 'Accounts', record, NULL) AS account
    FROM changes
)
WHERE turn = turns AND op_name = 'update' AND module_name IN ('Contacts', 'Accounts')
