SELECT table_name, column_name, place AS column_position, data_type, required,
       count(fields[place]) AS filled_rows
FROM ({{column_rules}}) LEFT JOIN ({{stored_rows}}) USING (table_name)
GROUP BY ALL
