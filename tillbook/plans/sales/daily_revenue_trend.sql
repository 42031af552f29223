WITH sold AS (
    SELECT day, count(DISTINCT order_id) AS n, sum(revenue) AS money FROM ({{sold_lines}}) GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS sales_date FROM sold
)
SELECT sales_date,
       (SELECT coalesce(sum(n), 0)::BIGINT FROM sold WHERE day = sales_date) AS order_count,
       (SELECT coalesce(sum(money), 0) FROM sold WHERE day = sales_date) AS revenue,
       (SELECT coalesce(sum(money), 0) FROM sold WHERE sales_date - day BETWEEN 0 AND 6) AS revenue_7d,
       (SELECT coalesce(sum(money), 0) FROM sold WHERE sales_date - day BETWEEN 0 AND 27) AS revenue_28d,
       (SELECT coalesce(sum(money), 0) FROM sold
        WHERE day BETWEEN date_trunc('month', sales_date) AND sales_date) AS month_to_date,
       if(sales_date - 364 >= (SELECT min(day) FROM sold),
          (SELECT coalesce(sum(money), 0) FROM sold WHERE day = sales_date - 364), NULL) AS revenue_year_ago
FROM calendar
