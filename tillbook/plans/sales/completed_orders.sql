-- Completed orders, with their time, day and month in UTC.
SELECT order_id, customer_id, delivery_days, promo_code,
       timezone('UTC', ordered_at) AS placed,
       placed::DATE AS day,
       make_date(year(day), month(day), 1) AS month
FROM shop_orders
WHERE status = 'completed'
