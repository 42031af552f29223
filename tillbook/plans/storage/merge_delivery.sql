WITH records AS ({{current_records}}),
kept AS ({{stored_rows}}),
roots AS (
    SELECT table_name, row_key FROM kept
    UNION SELECT table_name, row_key FROM records WHERE table_name IN ('customers', 'products')
),
heads AS (
    SELECT table_name, row_key FROM records
    WHERE table_name = 'orders' AND cells['customer_id'] IN (SELECT row_key FROM roots WHERE table_name = 'customers')
),
all_heads AS (SELECT row_key FROM heads UNION SELECT row_key FROM kept WHERE table_name = 'orders'),
lines AS (
    SELECT table_name, row_key FROM records
    WHERE table_name = 'order_items' AND cells['order_id'] IN (FROM all_heads)
      AND cells['product_id'] IN (SELECT row_key FROM roots WHERE table_name = 'products')
),
all_lines AS (SELECT row_key FROM lines UNION SELECT row_key FROM kept WHERE table_name = 'order_items'),
admitted AS (
    FROM heads UNION ALL FROM lines
    UNION ALL
    SELECT table_name, row_key FROM records
    WHERE table_name IN ('customers', 'products')
       OR table_name = 'payments' AND cells['order_id'] IN (FROM all_heads)
       OR table_name = 'returns' AND cells['order_item_id'] IN (FROM all_lines)
),
fates AS (
    SELECT table_name, fields IS NOT NULL OR admitted.row_key IS NOT NULL AS present,
           CASE WHEN cells IS NULL THEN NULL
                WHEN admitted.row_key IS NULL THEN 'rejected'
                WHEN fields IS NULL THEN 'inserted'
                WHEN map_values(cells) IS DISTINCT FROM fields THEN 'updated'
                ELSE 'unchanged' END AS fate,
           if(admitted.row_key IS NULL, money,
              coalesce(cells['unit_price'], cells['amount'], cells['refunded_amount'])::DECIMAL(12, 2)) AS worth
    FROM records LEFT JOIN admitted USING (table_name, row_key) FULL JOIN kept USING (table_name, row_key)
)
SELECT table_name, count(*) FILTER (fate = 'inserted') AS inserted, count(*) FILTER (fate = 'updated') AS updated,
       count(*) FILTER (fate = 'unchanged') AS unchanged, count(*) FILTER (fate = 'rejected') AS rejected,
       count(*) FILTER (present) AS row_count, sum(worth) AS money_total
FROM (SELECT DISTINCT table_name FROM ({{column_rules}})) LEFT JOIN fates USING (table_name)
GROUP BY ALL
