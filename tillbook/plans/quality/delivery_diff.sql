SELECT table_name, row_key, if(fields IS NULL, 'new', 'changed') AS change_kind,
       array_to_string([map_keys(cells)[n] FOR n IN generate_series(1, len(fields))
                        IF map_values(cells)[n] IS DISTINCT FROM fields[n]], ',') AS changed_columns
FROM ({{current_records}}) LEFT JOIN ({{stored_rows}}) USING (table_name, row_key)
WHERE map_values(cells) IS DISTINCT FROM fields
