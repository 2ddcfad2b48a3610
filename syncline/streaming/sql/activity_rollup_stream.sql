WITH samples AS (
    SELECT doc ->> 'SquareId' AS square_id, doc ->> 'TimeInterval' AS millis, [
        if(regexp_full_match(doc ->> name, '[0-9]{1,15}(\.[0-9]+)?'), try_cast(doc ->> name AS DECIMAL(30, 15)), 0)
        FOR name IN ['SmsInActivity', 'SmsOutActivity', 'CallInActivity', 'CallOutActivity', 'InternetTrafficActivity']
    ] AS measures
    FROM (SELECT try_cast(file_text AS JSON) AS doc FROM activity_files)
    WHERE len(json_keys(doc)) = list_unique(json_keys(doc))
        AND coalesce(json_type(doc, 'user'), 'NULL') IN ('OBJECT', 'NULL')
        AND NOT list_has_any(['OBJECT', 'ARRAY'], json_type(doc, [
            '$.SquareId', '$.CountryCode', '$.SmsInActivity', '$.SmsOutActivity', '$.CallInActivity',
            '$.CallOutActivity', '$.InternetTrafficActivity', '$.user.firstName', '$.user.lastName'
        ]))
)
SELECT square_id, epoch_ms(try_cast(millis AS BIGINT))::DATE AS activity_day, count(*) AS samples,
    sum(measures[1] + measures[2])::VARCHAR::DOUBLE AS sms_total,
    sum(measures[3] + measures[4])::VARCHAR::DOUBLE AS call_total,
    sum(measures[5])::VARCHAR::DOUBLE AS internet_total
FROM samples
WHERE square_id <> '' AND regexp_full_match(millis, '[0-9]{1,13}')
GROUP BY ALL
