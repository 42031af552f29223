WITH spent AS (
    SELECT year(day)::INT AS sales_year, customer_id, sum(revenue) AS money FROM ({{sold_lines}}) GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sales_year ORDER BY money) AS i,
           count(*) OVER (PARTITION BY sales_year) AS n
    FROM spent
)
SELECT sales_year, n AS buyers, sum(money) AS revenue,
       sum(money) FILTER (i > n - ceil(n / 100)) / nullif(revenue, 0) AS top_1pct_share,
       sum(money) FILTER (i > n - ceil(n / 10)) / nullif(revenue, 0) AS top_10pct_share,
       sum((2 * i - n - 1) * money) / nullif(n * revenue, 0) AS gini
FROM numbered
GROUP BY sales_year, n
