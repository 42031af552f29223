SELECT customer_id, min(day) AS first_order_date, min(month) AS cohort_month
FROM ({{completed_orders}})
GROUP BY ALL
