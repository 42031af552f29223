SELECT lower(trim(c.city, ' ' || chr(160))) AS city, count(*) AS order_count,
       count(delivery_days) AS timed_orders, count(back.order_id) AS returned_orders,
       avg(delivery_days) AS mean_days,
       list(delivery_days ORDER BY delivery_days NULLS LAST)[(timed_orders + 1) // 2] AS p50_days,
       list(delivery_days ORDER BY delivery_days NULLS LAST)[(9 * timed_orders + 9) // 10] AS p90_days
FROM ({{completed_orders}})
JOIN shop_customers AS c USING (customer_id)
LEFT JOIN (SELECT DISTINCT order_id FROM shop_returns NATURAL JOIN shop_order_items) AS back USING (order_id)
GROUP BY 1
