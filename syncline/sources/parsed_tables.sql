WITH
-- The input tables with their JSON parsed. A column holds null where the text is no JSON object or
-- names a member twice.
modules AS (
    SELECT *, key_fields[1] AS key_field, module_name IN ('Contacts', 'Accounts') AS is_subscribed,
        [name FOR name IN field_names IF name <> 'id'] AS storable_fields
    FROM module_settings
),
journal AS (
    SELECT j.* EXCLUDE (doc), m.module_name, coalesce(m.is_subscribed, false) AS is_subscribed,
        if(is_deleted, 'delete', 'update') AS op_name,
        if(json_type(doc) = 'OBJECT' AND len(json_keys(doc)) = list_unique(json_keys(doc)), doc, NULL) AS record
    FROM (SELECT *, try_cast(record_json AS JSON) AS doc FROM source_changes) j
    LEFT JOIN modules m ON m.id_prefix = split_part(record_id, 'x', 1)
),
current_rows AS (
    SELECT * FROM journal QUALIFY seq = max(seq) OVER (PARTITION BY record_id)
),
polls AS (
    SELECT sync_no, polled_at, doc -> 'result' AS result,
        coalesce(len(json_keys(doc)) = list_unique(json_keys(doc)) AND (doc -> 'success')::VARCHAR = 'true', false)
            AS is_good
    FROM (SELECT *, try_cast(response_body AS JSON) AS doc FROM sync_responses)
),
poll_changes AS (
    SELECT sync_no, op_name, (place + 1)::INTEGER AS entry_no, named ->> '$' AS record_id, element
    FROM (
        SELECT *, if(op_name = 'update', element -> 'id', element) AS named
        FROM (
            SELECT sync_no, op_name, unnest(range(len(elements))) AS place, unnest(elements) AS element
            FROM (
                SELECT sync_no, 'update' AS op_name, result -> '$.updated[*]' AS elements FROM polls WHERE is_good
                UNION ALL
                SELECT sync_no, 'delete', result -> '$.deleted[*]' FROM polls WHERE is_good
            )
        )
    )
    WHERE json_type(named) = 'VARCHAR'
),
records AS (
    SELECT r.* EXCLUDE (doc), m.key_field,
        if(json_type(doc) = 'OBJECT' AND len(json_keys(doc)) = list_unique(json_keys(doc)), doc, NULL) AS record,
        record ->> m.key_field AS source_id
    FROM (SELECT *, try_cast(record_json AS JSON) AS doc FROM target_records) r
    LEFT JOIN modules m USING (module_name)
),
record_fields AS (
    SELECT module_name, record_id, field_name, record ->> field_name AS field_value
    FROM (SELECT *, unnest(json_keys(record)) AS field_name FROM records)
),
decoded AS (
    SELECT c.* EXCLUDE (key_doc, value_doc, has_key), value_doc AS record,
        CASE
            WHEN has_key IS NOT TRUE THEN 'bad_key'
            WHEN (op_name IN ('update', 'delete')) IS NOT TRUE THEN 'skipped'
            WHEN m.key_field IS NULL THEN 'unconfigured'
            WHEN (
                json_type(named) = 'VARCHAR' AND (named ->> '$') <> ''
                AND len(json_keys(value_doc)) = list_unique(json_keys(value_doc))
            ) IS NOT TRUE THEN 'bad_value'
            ELSE if(op_name = 'update', 'upsert', 'delete')
        END AS status,
        if(status IN ('upsert', 'delete'), named ->> '$', NULL) AS source_id
    FROM (
        SELECT *,
            json_type(key_doc) = 'OBJECT' AND len(json_keys(key_doc)) = list_unique(json_keys(key_doc)) AS has_key,
            if(has_key, key_doc ->> 'operation', NULL) AS op_name,
            if(has_key, key_doc ->> 'module', NULL) AS module_name,
            if(op_name = 'update', value_doc -> 'id', value_doc) AS named
        FROM (
            SELECT DISTINCT *, try_cast(msg_key AS JSON) AS key_doc, try_cast(msg_value AS JSON) AS value_doc
            FROM change_messages
            WHERE topic = 'first_topic'
        )
    ) c
    LEFT JOIN modules m USING (module_name)
),
changes AS (
    SELECT *, row_number() OVER (per_record ORDER BY sent_at, partition_no, offset_no) AS turn,
        count(*) OVER per_record AS turns
    FROM decoded
    WHERE source_id IS NOT NULL
    WINDOW per_record AS (PARTITION BY module_name, source_id)
),
keyed_requests AS (
    SELECT * EXCLUDE (k, v),
        CASE topic WHEN 'get_topic' THEN 'get' WHEN 'update_topic' THEN 'revise' ELSE 'create' END AS request_kind,
        if(json_type(k) = 'OBJECT' AND len(json_keys(k)) = list_unique(json_keys(k)), k, NULL) AS request_key,
        if(request_kind <> 'get' AND json_type(v) = 'OBJECT' AND len(json_keys(v)) = list_unique(json_keys(v)), v, NULL)
            AS element,
        request_key ->> 'module' AS requested_module,
        request_key ->> 'userID' AS user_id,
        request_key ->> 'nameOrId' AS name_or_id,
        request_key ->> 'nameOrIdFieldName' AS field_name,
        request_key ->> 'date' AS date_text,
        if(regexp_full_match(date_text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?') AND date_text >= '0001',
            try_cast(date_text AS TIMESTAMP), NULL) AS asked_at,
        coalesce(requested_module IN ('orderTickets', 'orderAbbonamenti'), false) AS is_order,
        if(is_order, 'cbElencoTitoli', requested_module) AS table_name
    FROM (
        SELECT DISTINCT *, try_cast(msg_key AS JSON) AS k, try_cast(msg_value AS JSON) AS v
        FROM request_messages
        WHERE topic IN ('get_topic', 'save_topic', 'signed_topic', 'update_topic')
    )
),
requests AS (
    SELECT r.*, m.storable_fields, is_order AND request_kind = 'create' AS is_ticket,
        CASE requested_module
            WHEN 'orderTickets' THEN 'Ticket' WHEN 'orderAbbonamenti' THEN 'Abbonamento' ELSE requested_module
        END AS write_name,
        CASE
            WHEN request_kind = 'get' THEN 'query'
            WHEN request_kind = 'revise' THEN 'revise'
            WHEN is_order THEN 'createTitoli'
            WHEN requested_module = 'cbManifestazioni' THEN 'createManifestation'
            WHEN requested_module = 'cbAbbonamenti' THEN 'createAbbonamento'
            ELSE 'create'
        END AS op_name,
        CASE
            WHEN request_key IS NULL THEN 'Bad key'
            WHEN coalesce(requested_module, '') = '' THEN 'Miss module field'
            WHEN request_kind = 'get' AND coalesce(field_name, '') = '' THEN 'Miss module field'
            WHEN request_kind = 'get' AND coalesce(name_or_id, '') = '' THEN 'Miss nameOrId field'
            WHEN request_kind <> 'get' AND element IS NULL THEN 'Bad value'
            WHEN request_kind = 'get' AND date_text <> '' AND asked_at IS NULL THEN 'Bad date'
            WHEN m.module_name IS NULL OR request_kind = 'get' AND NOT list_contains(m.field_names, field_name)
                THEN 'Error on: ' || requested_module
        END AS reason
    FROM keyed_requests r
    LEFT JOIN modules m ON m.module_name = r.table_name
),
-- Every field that a valid create or revise stores, the two stamps included.
request_fields AS (
    SELECT topic, partition_no, offset_no, sent_at, request_kind, table_name AS module_name,
        element ->> 'id' AS record_id, name AS field_name,
        CASE name WHEN 'assigned_user_id' THEN user_id WHEN 'element_type' THEN write_name ELSE element ->> name END
            AS field_value
    FROM (SELECT *, unnest(storable_fields) AS name FROM requests WHERE reason IS NULL AND request_kind <> 'get')
    WHERE name IN ('assigned_user_id', 'element_type') OR list_contains(json_keys(element), name)
),
commands AS (
    SELECT c.* EXCLUDE (doc), m.module_name, m.storable_fields,
        if(json_type(doc) = 'OBJECT' AND len(json_keys(doc)) = list_unique(json_keys(doc)), doc, NULL) AS element,
        if(op_name = 'delete', record_id, element ->> 'id') AS named_id,
        if(list_contains(m.storable_fields, search_on), nullif(element ->> search_on, ''), NULL) AS search_text
    FROM (SELECT *, try_cast(element_json AS JSON) AS doc FROM write_commands) c
    LEFT JOIN modules m ON m.module_name = c.element_type
),
-- Every field that a command stores, a create's default owner included.
command_fields AS (
    SELECT command_no, op_name, module_name, named_id AS record_id, field_name,
        if(list_contains(json_keys(element), field_name), element ->> field_name, user_id) AS field_value
    FROM (SELECT *, unnest(storable_fields) AS field_name FROM commands WHERE element IS NOT NULL)
    WHERE list_contains(json_keys(element), field_name) OR op_name = 'create' AND field_name = 'assigned_user_id'
),
calls AS (
    SELECT * EXCLUDE (k, doc),
        if(len(json_keys(k)) = list_unique(json_keys(k)), k ->> 'module', NULL) AS module_name,
        if(json_type(doc) = 'OBJECT' AND len(json_keys(doc)) = list_unique(json_keys(doc)), doc, NULL) AS body,
        CASE
            WHEN response_body IS NULL THEN 'no_response'
            WHEN body IS NULL THEN 'unreadable'
            WHEN (body -> 'success')::VARCHAR = 'true' THEN 'ok'
            WHEN (body -> 'success')::VARCHAR = 'false' THEN 'refused'
            ELSE 'no_flag'
        END AS outcome
    FROM (SELECT *, try_cast(request_key AS JSON) AS k, try_cast(response_body AS JSON) AS doc FROM service_calls)
),
logs AS (
    SELECT 'change_messages' AS log_name, * FROM change_messages
    UNION ALL
    SELECT 'request_messages', * FROM request_messages
)
