SELECT month, category,
       (row_number() OVER (PARTITION BY month, category ORDER BY sum(revenue - refunds) DESC, product_id))::INT
           AS sales_rank,
       product_id, sum(quantity)::BIGINT AS units, sum(revenue - refunds) AS net_revenue
FROM ({{sold_lines}}) JOIN shop_products USING (product_id)
GROUP BY month, category, product_id
QUALIFY sales_rank <= 3
