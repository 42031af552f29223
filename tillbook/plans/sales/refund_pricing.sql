SELECT return_id, order_item_id, refunded_amount,
       round(quantity::DECIMAL(20, 0) * unit_price * (1 - discount_pct), 2)::DECIMAL(38, 2) AS full_refund,
       round(full_refund * 0.5, 2) AS half_refund,
       CASE refunded_amount WHEN full_refund THEN 'full' WHEN half_refund THEN 'half' ELSE 'other' END
           AS refund_kind
FROM shop_returns
JOIN shop_order_items USING (order_item_id)
