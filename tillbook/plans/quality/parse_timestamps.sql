SELECT table_name, record_no, raw_text, try_cast(cleaned AS TIMESTAMP) AS parsed_at,
       CASE WHEN missing THEN 'missing' WHEN cleaned IS NULL THEN 'malformed' ELSE 'parsed' END AS outcome
FROM ({{delivered_cells}})
WHERE ends_with(column_name, '_at')
