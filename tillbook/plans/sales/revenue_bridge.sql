WITH sold AS (
    SELECT month, category, product_id, sum(quantity) AS units, sum(revenue) AS money, money / units AS price
    FROM ({{sold_lines}}) JOIN shop_products USING (product_id)
    WHERE quantity > 0
    GROUP BY month, category, product_id
),
past AS (SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM sold)
SELECT month, category,
       coalesce(sum(past.money), 0) AS previous_revenue,
       coalesce(sum(now.money), 0) AS revenue,
       coalesce(sum((now.units - past.units) * past.price), 0) AS volume_effect,
       coalesce(sum(now.units * (now.price - past.price)), 0) AS price_effect,
       coalesce(sum(now.money) FILTER (past.units IS NULL), 0) AS gained_revenue,
       coalesce(sum(past.money) FILTER (now.units IS NULL), 0) AS lost_revenue
FROM sold AS now FULL JOIN past USING (month, category, product_id)
WHERE month > (SELECT min(month) FROM sold) AND month <= (SELECT max(month) FROM sold)
GROUP BY ALL
