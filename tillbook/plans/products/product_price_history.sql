WITH days AS (
    SELECT product_id, day, max(unit_price) AS price, sum(quantity) AS sold FROM ({{sold_lines}}) GROUP BY ALL
),
starts AS (
    SELECT * FROM days QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY day)
),
spans AS (
    SELECT product_id, day AS valid_from, lead(day) OVER (PARTITION BY product_id ORDER BY day) AS valid_to,
           price AS unit_price
    FROM starts
)
SELECT spans.*, sum(sold)::BIGINT AS units
FROM spans JOIN days USING (product_id)
WHERE day >= valid_from AND (day < valid_to OR valid_to IS NULL)
GROUP BY ALL
