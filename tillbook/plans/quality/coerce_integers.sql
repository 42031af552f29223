SELECT record_no, raw_text, try_cast(cleaned AS INT) AS delivery_days,
       CASE WHEN missing THEN 'missing'
            WHEN NOT is_number THEN 'not_numeric'
            WHEN cleaned IS NULL THEN 'malformed'
            ELSE 'parsed' END AS outcome
FROM ({{delivered_cells}})
WHERE column_name = 'delivery_days'
