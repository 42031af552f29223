SELECT product_a, product_b, together AS pair_orders,
       together / held_a AS confidence_ab, together / held_b AS confidence_ba,
       together * (SELECT count(DISTINCT order_id) FROM ({{sold_lines}})) / (held_a * held_b) AS lift
FROM ({{co_purchases}})
WHERE product_a < product_b AND together >= 3
