SELECT order_id, customer_id, strftime(timezone('UTC', ordered_at), '%Y-%m-%dT%H:%M:%S.%f+00:00') AS ordered_at,
       status, delivery_days::VARCHAR AS delivery_days, promo_code
FROM shop_orders
