WITH records AS ({{current_records}}),
buyers AS (SELECT * FROM records WHERE table_name = 'customers'),
goods AS (SELECT * FROM records WHERE table_name = 'products'),
heads AS (
    SELECT * FROM records WHERE table_name = 'orders' AND cells['customer_id'] IN (SELECT row_key FROM buyers)
),
lines AS (
    SELECT * FROM records
    WHERE table_name = 'order_items' AND cells['order_id'] IN (SELECT row_key FROM heads)
      AND cells['product_id'] IN (SELECT row_key FROM goods)
),
loaded AS (
    FROM buyers UNION ALL FROM goods UNION ALL FROM heads UNION ALL FROM lines
    UNION ALL FROM records WHERE table_name = 'payments' AND cells['order_id'] IN (SELECT row_key FROM heads)
    UNION ALL FROM records WHERE table_name = 'returns' AND cells['order_item_id'] IN (SELECT row_key FROM lines)
)
SELECT table_name, record_no, offered.row_key,
       CASE WHEN offered.faults IS NOT NULL THEN 'invalid'
            WHEN records.row_key IS NULL THEN 'superseded'
            ELSE 'orphan' END AS outcome
FROM ({{delivered_records}}) AS offered
LEFT JOIN records USING (table_name, record_no)
ANTI JOIN loaded USING (table_name, record_no)
