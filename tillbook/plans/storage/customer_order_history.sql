SELECT order_id, customer_id, timezone('UTC', o.ordered_at) AS ordered_at, status,
       row_number() OVER history AS order_number,
       timezone('UTC', lag(o.ordered_at) OVER history) AS previous_ordered_at,
       count(if(status = 'completed', 1, NULL)) OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS completed_before
FROM shop_orders AS o
WINDOW history AS (PARTITION BY customer_id ORDER BY o.ordered_at, order_id)
