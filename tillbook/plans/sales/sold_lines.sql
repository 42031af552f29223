-- The lines of completed orders, with their revenue and all refunds on them.
SELECT *,
       (quantity::DECIMAL(20, 0) * unit_price * (1 - discount_pct))::DECIMAL(38, 6) AS revenue,
       (SELECT coalesce(sum(refunded_amount), 0) FROM shop_returns AS back
        WHERE back.order_item_id = line.order_item_id) AS refunds
FROM shop_order_items AS line
JOIN ({{completed_orders}}) USING (order_id)
