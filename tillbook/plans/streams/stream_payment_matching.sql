SELECT o.order_id, placed AS ordered_at, count(payment_id) AS prompt_payments,
       coalesce(sum(amount), 0) AS prompt_amount, timezone('UTC', min(paid_at)) AS first_paid_at,
       count(payment_id) = 0 AS overdue
FROM ({{completed_orders}}) AS o
LEFT JOIN shop_payments AS p
  ON p.order_id = o.order_id AND timezone('UTC', paid_at) BETWEEN placed AND placed + INTERVAL 12 MINUTE
GROUP BY ALL
