SELECT order_item_id, order_id, customer_id, product_id, month, category, acquisition_channel,
       if(month > cohort_month, 'returning', 'new') AS buyer_type,
       quantity, revenue, refunds,
       (quantity::DECIMAL(20, 0) * unit_cost)::DECIMAL(38, 2) AS cost
FROM ({{sold_lines}})
JOIN ({{first_purchases}}) USING (customer_id)
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN shop_products USING (product_id)
