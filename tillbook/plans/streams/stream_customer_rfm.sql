SELECT customer_id, min(placed) AS first_ordered_at, max(placed) AS last_ordered_at,
       last(order_id ORDER BY placed, order_id) AS last_order_id,
       min(DATE '2026-01-01' - day)::INT AS recency_days,
       count(DISTINCT order_id) AS frequency, sum(revenue) AS monetary
FROM ({{sold_lines}})
GROUP BY ALL
