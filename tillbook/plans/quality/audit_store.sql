-- The stored tables stand in for the delivered ones.
WITH raw_customers AS (
    SELECT 0 AS record_no, COLUMNS(*)::VARCHAR
    FROM (SELECT * REPLACE (timezone('UTC', registered_at) AS registered_at) FROM shop_customers)
),
raw_products AS (SELECT 0 AS record_no, COLUMNS(*)::VARCHAR FROM shop_products),
raw_orders AS (
    SELECT 0 AS record_no, COLUMNS(*)::VARCHAR
    FROM (SELECT * REPLACE (timezone('UTC', ordered_at) AS ordered_at) FROM shop_orders)
),
raw_order_items AS (SELECT 0 AS record_no, COLUMNS(*)::VARCHAR FROM shop_order_items),
raw_payments AS (
    SELECT 0 AS record_no, COLUMNS(*)::VARCHAR
    FROM (SELECT * REPLACE (timezone('UTC', paid_at) AS paid_at) FROM shop_payments)
),
raw_returns AS (
    SELECT 0 AS record_no, COLUMNS(*)::VARCHAR
    FROM (SELECT * REPLACE (timezone('UTC', returned_at) AS returned_at) FROM shop_returns)
)
SELECT * FROM ({{validate_dataset}})
