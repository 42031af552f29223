WITH active AS (SELECT DISTINCT customer_id, month FROM ({{completed_orders}})),
calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM active
),
carried AS (SELECT customer_id, (month + INTERVAL 1 MONTH)::DATE AS month FROM active),
moves AS (
    SELECT month,
           CASE WHEN active.month IS NULL THEN 'lost'
                WHEN carried.month IS NOT NULL THEN 'retained'
                WHEN active.month = cohort_month THEN 'new'
                ELSE 'reactivated' END AS kind
    FROM active FULL JOIN carried USING (customer_id, month) JOIN ({{first_purchases}}) USING (customer_id)
)
SELECT month, count(*) FILTER (kind <> 'lost') AS active_buyers, count(*) FILTER (kind = 'new') AS new_buyers,
       count(*) FILTER (kind = 'retained') AS retained_buyers,
       count(*) FILTER (kind = 'reactivated') AS reactivated_buyers,
       count(*) FILTER (kind = 'lost') AS lost_buyers
FROM calendar LEFT JOIN moves USING (month)
GROUP BY ALL
