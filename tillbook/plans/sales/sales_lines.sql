SELECT order_item_id, order_id, customer_id, product_id, placed AS ordered_at, quantity, revenue
FROM ({{sold_lines}})
