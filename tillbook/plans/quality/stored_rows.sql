-- One row per stored row: its fields as canonical text, its time and its money.
SELECT 'customers' AS table_name, customer_id AS row_key, timezone('UTC', registered_at) AS instant,
       NULL::DECIMAL(12, 2) AS money, [customer_id, instant::VARCHAR, city, acquisition_channel] AS fields
FROM shop_customers
UNION ALL
SELECT 'products', product_id, NULL, unit_price,
       [product_id, product_name, category, unit_price::DECIMAL(18, 4)::VARCHAR, unit_cost::DECIMAL(18, 4)::VARCHAR]
FROM shop_products
UNION ALL
SELECT 'orders', order_id, timezone('UTC', ordered_at) AS instant, NULL,
       [order_id, customer_id, instant::VARCHAR, status, delivery_days::DECIMAL(18, 4)::VARCHAR, promo_code]
FROM shop_orders
UNION ALL
SELECT 'order_items', order_item_id, NULL, unit_price,
       [order_item_id, order_id, product_id, quantity::DECIMAL(18, 4)::VARCHAR,
        unit_price::DECIMAL(18, 4)::VARCHAR, discount_pct::DECIMAL(18, 4)::VARCHAR]
FROM shop_order_items
UNION ALL
SELECT 'payments', payment_id, timezone('UTC', paid_at) AS instant, amount,
       [payment_id, order_id, instant::VARCHAR, payment_method, amount::DECIMAL(18, 4)::VARCHAR]
FROM shop_payments
UNION ALL
SELECT 'returns', return_id, timezone('UTC', returned_at) AS instant, refunded_amount,
       [return_id, order_item_id, instant::VARCHAR, reason, refunded_amount::DECIMAL(18, 4)::VARCHAR]
FROM shop_returns
