WITH lines AS (
    SELECT customer_id, product_id, category, quantity, revenue
    FROM ({{sold_lines}}) JOIN shop_products USING (product_id)
),
favourites AS (
    SELECT customer_id, first(category ORDER BY money DESC, category) AS category
    FROM (SELECT customer_id, category, sum(revenue) AS money FROM lines GROUP BY ALL)
    GROUP BY customer_id
),
offers AS (
    SELECT customer_id, first(product_id ORDER BY units DESC, product_id) AS offer_product_id
    FROM favourites
    JOIN (SELECT category, product_id, sum(quantity) AS units FROM lines GROUP BY ALL) USING (category)
    ANTI JOIN lines USING (customer_id, product_id)
    GROUP BY customer_id
)
SELECT customer_id, segment, recency_days, monetary, category AS favourite_category, offer_product_id
FROM ({{rfm_scores}}) LEFT JOIN favourites USING (customer_id) LEFT JOIN offers USING (customer_id)
WHERE recency_days >= 90
