WITH versions AS (
    SELECT * REPLACE (timezone('UTC', ordered_at) AS ordered_at), NULL::BIGINT AS record_no FROM shop_orders
    UNION ALL
    SELECT row_key, cells['customer_id'], cells['ordered_at']::TIMESTAMP, cells['status'],
           cells['delivery_days']::INT, cells['promo_code'], record_no
    FROM ({{current_records}})
    WHERE table_name = 'orders'
)
SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY record_no NULLS LAST) = 1
