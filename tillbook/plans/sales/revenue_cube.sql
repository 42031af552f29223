SELECT grouping(line.month, p.category, c.acquisition_channel)::INT AS grain,
       coalesce(strftime(line.month, '%Y-%m'), 'ALL') AS month_label,
       coalesce(p.category, 'ALL') AS category,
       coalesce(c.acquisition_channel, 'ALL') AS acquisition_channel,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS buyers,
       sum(revenue) AS gross_revenue, sum(revenue - refunds) AS net_revenue
FROM ({{sold_lines}}) AS line
JOIN shop_products AS p USING (product_id)
JOIN shop_customers AS c USING (customer_id)
GROUP BY CUBE (line.month, p.category, c.acquisition_channel)
HAVING count(*) > 0
