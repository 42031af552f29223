WITH members AS (SELECT * FROM ({{first_purchases}}) JOIN shop_customers USING (customer_id)),
cohorts AS (SELECT cohort_month, acquisition_channel, count(*) AS size FROM members GROUP BY ALL),
calendar AS (
    SELECT *, unnest(generate_series(
        cohort_month,
        (SELECT max(month) FROM ({{completed_orders}}) JOIN members USING (customer_id)),
        INTERVAL 1 MONTH))::DATE AS month
    FROM cohorts
),
earned AS (
    SELECT cohort_month, acquisition_channel, month, sum(revenue - refunds) AS net
    FROM ({{sold_lines}}) JOIN members USING (customer_id)
    GROUP BY ALL
)
SELECT cohort_month, acquisition_channel, date_diff('month', cohort_month, month)::INT AS month_number,
       size AS cohort_customers, coalesce(net, 0) AS net_revenue,
       sum(net_revenue) OVER (PARTITION BY cohort_month, acquisition_channel ORDER BY month)
           AS cumulative_revenue,
       cumulative_revenue / size AS value_per_customer
FROM calendar LEFT JOIN earned USING (cohort_month, acquisition_channel, month)
