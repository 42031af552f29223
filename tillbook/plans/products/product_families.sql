WITH RECURSIVE links AS (
    SELECT product_a, product_b
    FROM ({{co_purchases}})
    WHERE together >= 2 AND 20 * together >= held_a + held_b - together
      AND product_a IN (SELECT product_id FROM shop_products)
      AND product_b IN (SELECT product_id FROM shop_products)
),
reach(product_id, kin) AS (
    SELECT product_id, product_id FROM shop_products
    UNION
    SELECT product_id, product_b FROM reach JOIN links ON product_a = kin
)
SELECT product_id, min(kin) AS family_id, count(*) AS family_size,
       (SELECT count(*) FROM links WHERE product_a = product_id) AS link_count
FROM reach
GROUP BY product_id
