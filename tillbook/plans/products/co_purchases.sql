-- Every ordered pair of products that share a basket, and how many baskets hold each and both.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS held
    FROM (SELECT DISTINCT order_id, product_id FROM ({{sold_lines}}))
)
SELECT a.product_id AS product_a, b.product_id AS product_b, a.held AS held_a, b.held AS held_b,
       count(*) AS together
FROM members AS a JOIN members AS b USING (order_id)
WHERE a.product_id <> b.product_id
GROUP BY ALL
