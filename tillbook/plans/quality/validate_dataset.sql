WITH cells AS ({{delivered_cells}}),
checks AS (
    SELECT table_name, column_name,
           unnest([if(data_type <> 'string', 'type', NULL), if(required, 'not_null', NULL),
                   if(allowed IS NULL, NULL, 'allowed_values'), if(lowest IS NULL, NULL, 'range'),
                   if(place = 1, 'unique', NULL), if(parent IS NULL, NULL, 'foreign_key')]) AS rule
    FROM ({{column_rules}})
),
keys AS (SELECT * FROM cells WHERE place = 1 AND NOT missing),
offences AS (
    SELECT table_name, column_name, fault AS rule, record_no FROM cells
    UNION ALL
    (SELECT table_name, column_name, 'unique', record_no FROM keys
     QUALIFY row_number() OVER (PARTITION BY table_name, cleaned) > 1)
    UNION ALL
    SELECT table_name, column_name, 'foreign_key', record_no
    FROM cells ANTI JOIN keys ON keys.table_name = cells.parent AND keys.cleaned = cells.cleaned
    WHERE parent IS NOT NULL AND NOT missing
)
SELECT table_name, column_name, rule, count(record_no) AS violations,
       sum(count(record_no)) OVER () = 0 AS loadable
FROM checks LEFT JOIN offences USING (table_name, column_name, rule)
WHERE rule IS NOT NULL
GROUP BY table_name, column_name, rule
