WITH RECURSIVE members AS (SELECT DISTINCT order_id, product_id FROM ({{sold_lines}})),
baskets AS (SELECT count(DISTINCT order_id) AS n FROM members),
holders(order_id, products, held) AS (
    SELECT order_id, [product_id], count(*) OVER (PARTITION BY product_id) FROM members
    UNION ALL
    SELECT order_id, list_append(products, product_id), count(*) OVER (PARTITION BY products, product_id)
    FROM holders JOIN members USING (order_id)
    WHERE product_id > products[-1] AND held >= 5 AND held * 10000 >= (SELECT n FROM baskets)
)
SELECT DISTINCT array_to_string(products, ',') AS product_ids, len(products)::INT AS set_size,
       held AS basket_count, held / (SELECT n FROM baskets) AS support
FROM holders
WHERE len(products) > 1 AND held >= 5 AND held * 10000 >= (SELECT n FROM baskets)
