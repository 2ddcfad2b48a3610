SELECT module_name, field_name, count(*) AS present, count(*) FILTER (field_value IS NULL) AS null_values,
    count(*) FILTER (field_value = '') AS empty_values, min(total) - count(*) AS absent
FROM record_fields JOIN (SELECT module_name, count(*) AS total FROM records GROUP BY ALL) USING (module_name)
GROUP BY ALL
