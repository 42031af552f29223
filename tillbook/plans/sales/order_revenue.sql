SELECT order_id, customer_id, placed AS ordered_at, sum(revenue) AS revenue
FROM ({{sold_lines}})
GROUP BY ALL
