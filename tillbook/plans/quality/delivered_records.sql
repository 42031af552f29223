-- One row per delivered record, copies merged: its cleaned cells by column name, and its faults.
SELECT table_name, record_no, max(cleaned) FILTER (place = 1) AS row_key,
       map(list(column_name ORDER BY place), list(cleaned ORDER BY place)) AS cells,
       string_agg(column_name || ':' || fault, ',' ORDER BY place) AS faults
FROM (SELECT DISTINCT * FROM ({{delivered_cells}}))
GROUP BY table_name, record_no
