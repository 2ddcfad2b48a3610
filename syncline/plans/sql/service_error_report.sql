WITH labelled AS (
    SELECT called_at::DATE AS call_day, topic, coalesce(module_name, '') AS module_name, elapsed_ms,
        outcome <> 'ok' AS is_failure, if(is_failure, body ->> '$.error.code', NULL) AS code
    FROM calls
)
SELECT call_day, topic, module_name, count(*) AS calls, count(*) FILTER (is_failure) AS failures,
    failures / count(*) AS failure_rate, first(code ORDER BY frequency DESC, code) AS top_error,
    sum(elapsed_ms)::DOUBLE / count(elapsed_ms) AS mean_ms, max(elapsed_ms) AS max_ms
FROM (SELECT *, count(code) OVER (PARTITION BY call_day, topic, module_name, code) AS frequency FROM labelled)
GROUP BY call_day, topic, module_name
