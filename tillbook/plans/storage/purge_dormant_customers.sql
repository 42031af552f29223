WITH owned AS (
    SELECT 'customers' AS table_name, customer_id AS row_key, customer_id FROM shop_customers
    UNION ALL SELECT 'orders', order_id, customer_id FROM shop_orders
    UNION ALL SELECT 'order_items', order_item_id, customer_id FROM shop_order_items JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'payments', payment_id, customer_id FROM shop_payments JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'returns', return_id, customer_id
    FROM shop_returns JOIN shop_order_items USING (order_item_id) JOIN shop_orders USING (order_id)
),
judged AS (
    SELECT table_name, row_key, money,
           customer_id IS NOT NULL AND max(instant) OVER (PARTITION BY customer_id) < '2024-01-01' AS erased
    FROM ({{stored_rows}})
    LEFT JOIN (FROM owned SEMI JOIN shop_customers USING (customer_id)) USING (table_name, row_key)
)
SELECT table_name, count(*) FILTER (erased) AS erased_rows,
       coalesce(sum(money) FILTER (erased), nothing) AS erased_money,
       count(*) FILTER (NOT erased) AS row_count,
       coalesce(sum(money) FILTER (NOT erased), nothing) AS money_total
FROM (VALUES ('customers', NULL), ('products', 0), ('orders', NULL), ('order_items', 0), ('payments', 0), ('returns', 0))
    AS listed(table_name, nothing)
LEFT JOIN judged USING (table_name)
GROUP BY table_name, nothing
