WITH earned AS (
    SELECT product_id, coalesce(sum(revenue), 0) AS revenue
    FROM shop_products LEFT JOIN ({{sold_lines}}) USING (product_id)
    GROUP BY ALL
),
running AS (
    SELECT *, row_number() OVER best AS revenue_rank, sum(revenue) OVER best AS so_far,
           sum(revenue) OVER () AS total
    FROM earned
    WINDOW best AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, revenue_rank, so_far / nullif(total, 0) AS cumulative_share,
       CASE WHEN so_far - revenue < 0.80 * total THEN 'A'
            WHEN so_far - revenue < 0.95 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM running
