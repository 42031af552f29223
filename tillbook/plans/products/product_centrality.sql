WITH RECURSIVE ties AS ({{co_purchases}}),
nodes AS (
    SELECT product_a AS product_id, count(*) AS partners, sum(together)::BIGINT AS total_weight,
           count(*) OVER () AS n
    FROM ties
    GROUP BY product_a
),
walk(step, product_id, score) AS (
    SELECT 0, product_id, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, product_b, 0.15 / n + 0.85 * sum(score * together / total_weight)
    FROM walk JOIN nodes USING (product_id) JOIN ties ON product_a = product_id
    WHERE step < 20
    GROUP BY step, product_b, n
)
SELECT product_id, partners, total_weight, score FROM nodes JOIN walk USING (product_id) WHERE step = 20
