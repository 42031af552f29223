SELECT status, date_trunc('month', timezone('UTC', ordered_at))::DATE AS month,
       count(DISTINCT order_id) AS order_count,
       timezone('UTC', min(ordered_at)) AS first_ordered_at, timezone('UTC', max(ordered_at)) AS last_ordered_at,
       count(DISTINCT order_item_id) AS line_count, count(return_id) AS return_count
FROM shop_orders LEFT JOIN shop_order_items USING (order_id) LEFT JOIN shop_returns USING (order_item_id)
GROUP BY ALL
