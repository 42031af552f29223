SELECT return_id, order_item_id, customer_id,
       round(quantity::DECIMAL(20, 0) * unit_price * (1 - discount_pct), 2)::DECIMAL(38, 2) AS line_total,
       sum(refunded_amount) OVER (PARTITION BY order_item_id ORDER BY returned_at, return_id)
           AS refunded_so_far,
       refunded_so_far > line_total AS over_refunded,
       returned_at < ordered_at AS before_order,
       status <> 'completed' AS not_completed
FROM shop_returns JOIN shop_order_items USING (order_item_id) JOIN shop_orders USING (order_id)
QUALIFY over_refunded OR before_order OR not_completed
