WITH gaps AS (
    SELECT least(row_number() OVER history, 10)::INT AS order_number, (day - lag(day) OVER history)::INT AS gap
    FROM ({{completed_orders}})
    WINDOW history AS (PARTITION BY customer_id ORDER BY placed, order_id)
)
SELECT order_number, count(*) AS gap_count, avg(gap) AS mean_days,
       list(gap ORDER BY gap)[(count(*) + 1) // 2] AS p50_days,
       list(gap ORDER BY gap)[(9 * count(*) + 9) // 10] AS p90_days,
       count(*) FILTER (gap >= 90) AS after_lapse
FROM gaps
WHERE order_number > 1
GROUP BY order_number
