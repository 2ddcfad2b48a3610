WITH answers AS (
    SELECT describe_no, poller, doc -> '$.result.*' AS members
    FROM (SELECT *, try_cast(response_body AS JSON) AS doc FROM describe_responses)
    WHERE len(json_keys(doc)) = list_unique(json_keys(doc)) AND (doc -> 'success')::VARCHAR = 'true'
        AND json_type(doc, 'result') = 'OBJECT'
        AND len(json_keys(doc, 'result')) = list_unique(json_keys(doc, 'result'))
), descriptors AS (
    SELECT describe_no, poller, member ->> 'name' AS module_name, member ->> 'idPrefix' AS id_prefix,
        list_distinct([
            json_extract_string(name, '$') FOR name IN json_extract(member, '$.fields[*].name')
            IF json_type(name) = 'VARCHAR'
        ]) AS names
    FROM (SELECT *, unnest(members) AS member FROM answers)
    WHERE json_type(member, 'name') = 'VARCHAR' AND json_type(member, 'idPrefix') = 'VARCHAR'
        AND (member ->> 'name') <> '' AND (member ->> 'idPrefix') <> ''
), catalogs AS (
    SELECT describe_no, row_number() OVER in_turn AS catalog_no, lead(describe_no) OVER in_turn AS next_no
    FROM answers
    WHERE describe_no NOT IN (SELECT describe_no FROM descriptors GROUP BY describe_no, id_prefix HAVING count(*) > 1)
    WINDOW in_turn AS (PARTITION BY poller ORDER BY describe_no)
), entries AS (
    SELECT d.*, catalog_no, next_no,
        coalesce(array_to_string(list_sort([name FOR name IN names IF name <> '']), ','), '') AS field_list,
        coalesce(array_to_string(list_sort(list_distinct(
            [name FOR name IN m.copied_fields IF name <> '' AND NOT list_contains(names, name)]
        )), ','), '') AS missing
    FROM descriptors d JOIN catalogs USING (describe_no) LEFT JOIN modules m USING (module_name)
)
SELECT poller, id_prefix, min(describe_no) AS from_no, arg_max_null(next_no, describe_no) AS until_no,
    count(*) AS answers, module_name, field_list, arg_min(missing, describe_no) AS missing_fields
FROM (
    SELECT *, catalog_no
        - row_number() OVER (PARTITION BY poller, id_prefix, module_name, field_list ORDER BY describe_no) AS run
    FROM entries
)
GROUP BY poller, id_prefix, module_name, field_list, run
