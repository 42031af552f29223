WITH records AS ({{current_records}}),
all_orders AS (
    SELECT order_id, customer_id, placed FROM ({{completed_orders}})
    WHERE order_id NOT IN (SELECT row_key FROM records WHERE table_name = 'orders')
    UNION ALL
    SELECT row_key, cells['customer_id'], cells['ordered_at']::TIMESTAMP
    FROM records WHERE table_name = 'orders' AND cells['status'] = 'completed'
),
all_lines AS (
    SELECT order_id, quantity::DECIMAL(20, 0) AS quantity, unit_price, discount_pct FROM shop_order_items
    WHERE order_item_id NOT IN (SELECT row_key FROM records WHERE table_name = 'order_items')
    UNION ALL
    SELECT cells['order_id'], cells['quantity']::DECIMAL(20, 0), cells['unit_price']::DECIMAL(10, 2),
           cells['discount_pct']::DECIMAL(5, 4)
    FROM records WHERE table_name = 'order_items'
),
now AS (
    SELECT make_date(year(placed), month(placed), 1) AS month,
           count(DISTINCT order_id) AS n, count(DISTINCT customer_id) AS people,
           round(sum((1 - discount_pct) * (quantity * unit_price)), 2) AS money
    FROM all_orders JOIN all_lines USING (order_id)
    GROUP BY ALL
)
SELECT month, coalesce(n, 0) AS completed_orders, coalesce(people, 0) AS buyers,
       coalesce(money, 0) AS gross_revenue, coalesce(saved.gross_revenue, 0) AS previous_revenue,
       (n, people, money) IS DISTINCT FROM (saved.completed_orders, saved.buyers, saved.gross_revenue)
           AS restated
FROM now FULL JOIN ({{monthly_kpis}}) AS saved USING (month)
