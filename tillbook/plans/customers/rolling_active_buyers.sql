WITH active AS (SELECT DISTINCT customer_id, day FROM ({{completed_orders}})),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS activity_date FROM active
)
SELECT activity_date,
       count(DISTINCT customer_id) FILTER (activity_date - day < 1) AS buyers_1d,
       count(DISTINCT customer_id) FILTER (activity_date - day < 7) AS buyers_7d,
       count(DISTINCT customer_id) FILTER (activity_date - day < 30) AS buyers_30d,
       count(DISTINCT customer_id) AS buyers_90d
FROM calendar LEFT JOIN active ON day BETWEEN activity_date - 89 AND activity_date
GROUP BY ALL
