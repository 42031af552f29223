WITH verdicts AS (
    SELECT table_name, sum(violations)::BIGINT AS violations, loadable FROM ({{validate_dataset}}) GROUP BY ALL
),
offered AS (SELECT table_name, count(*) AS n FROM ({{delivered_cells}}) WHERE place = 1 GROUP BY ALL)
SELECT table_name, coalesce(n, 0) AS offered_rows, violations, loadable AS accepted,
       if(loadable, offered_rows, row_count) AS stored_rows
FROM verdicts JOIN ({{table_totals}}) USING (table_name) LEFT JOIN offered USING (table_name)
