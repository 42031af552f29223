WITH waits AS (
    SELECT *, day - lag(day) OVER (PARTITION BY customer_id ORDER BY placed, order_id) AS waited
    FROM ({{completed_orders}})
),
numbered AS (
    SELECT *, count(*) FILTER (waited >= 90) OVER (PARTITION BY customer_id ORDER BY placed, order_id) AS spell
    FROM waits
)
SELECT customer_id, min(day) AS first_order_date, max(day) AS last_order_date, count(*) AS order_count,
       DATE '2026-01-01' - max(day) >= 90 AS lapsed
FROM numbered
GROUP BY customer_id, spell
