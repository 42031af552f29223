WITH buyers AS (
    SELECT customer_id, min(DATE '2026-01-01' - day)::INT AS recency_days,
           count(DISTINCT order_id) AS frequency, sum(revenue) AS monetary
    FROM ({{sold_lines}})
    GROUP BY ALL
),
tiled AS (
    SELECT *, (6 - ntile(5) OVER (ORDER BY recency_days, customer_id))::INT AS r_score,
           (ntile(5) OVER (ORDER BY frequency, customer_id))::INT AS f_score,
           (ntile(5) OVER (ORDER BY monetary, customer_id))::INT AS m_score
    FROM buyers
)
SELECT * FROM tiled JOIN ({{segment_grid}}) USING (r_score, f_score)
