WITH openers AS (
    SELECT first(order_id ORDER BY placed, order_id) AS order_id, true AS opens
    FROM ({{completed_orders}})
    GROUP BY customer_id
),
valued AS (
    SELECT order_id, sum(quantity::DECIMAL(20, 0) * unit_price * discount_pct) AS given,
           sum(revenue) AS gross, sum(revenue - refunds) AS net
    FROM ({{sold_lines}})
    GROUP BY ALL
)
SELECT upper(trim(coalesce(promo_code, ''), ' ' || chr(160))) AS code,
       count(*) AS created_orders, count(if(status = 'completed', 1, NULL)) AS completed_orders,
       count(opens) AS first_orders, coalesce(sum(given), 0) AS discount_given,
       coalesce(sum(gross), 0) AS gross_revenue, coalesce(sum(net), 0) AS net_revenue
FROM shop_orders LEFT JOIN openers USING (order_id) LEFT JOIN valued USING (order_id)
GROUP BY ALL
