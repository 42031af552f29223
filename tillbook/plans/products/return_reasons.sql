SELECT category, reason, count(*) AS return_count, count(DISTINCT order_item_id) AS returned_lines,
       sum(refunded_amount) AS refunded_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY category) AS category_share,
       median(timezone('UTC', returned_at)::DATE - day) AS median_days
FROM shop_returns JOIN ({{sold_lines}}) USING (order_item_id) JOIN shop_products USING (product_id)
GROUP BY category, reason
