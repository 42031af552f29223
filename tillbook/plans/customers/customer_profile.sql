WITH done AS ({{completed_orders}}),
lines AS ({{sold_lines}}),
tastes AS (
    SELECT customer_id, category, sum(revenue) AS money FROM lines JOIN shop_products USING (product_id) GROUP BY ALL
)
SELECT customer_id, acquisition_channel,
       (SELECT count(*) FROM shop_orders WHERE customer_id = c.customer_id) AS created_orders,
       (SELECT count(*) FROM done WHERE customer_id = c.customer_id) AS completed_orders,
       (SELECT min(day) FROM done WHERE customer_id = c.customer_id) AS first_order_date,
       (SELECT max(day) FROM done WHERE customer_id = c.customer_id) AS last_order_date,
       (SELECT coalesce(sum(revenue), 0) FROM lines WHERE customer_id = c.customer_id) AS gross_revenue,
       (SELECT coalesce(sum(refunds), 0) FROM lines WHERE customer_id = c.customer_id) AS refunds,
       (SELECT coalesce(sum(amount), 0) FROM shop_payments JOIN shop_orders USING (order_id)
        WHERE customer_id = c.customer_id) AS amount_paid,
       (SELECT first(category ORDER BY money DESC, category) FROM tastes WHERE customer_id = c.customer_id)
           AS favourite_category
FROM shop_customers AS c
