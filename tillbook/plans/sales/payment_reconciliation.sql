SELECT order_id, coalesce(bill.amount, 0) AS amount_due, coalesce(sum(paid.amount), 0) AS amount_paid,
       count(payment_id) AS payment_count, amount_paid - amount_due AS difference,
       CASE WHEN status <> 'completed' THEN 'not_completed'
            WHEN payment_count = 0 THEN 'unpaid'
            WHEN difference < 0 THEN 'underpaid'
            ELSE 'overpaid' END AS finding
FROM shop_orders
LEFT JOIN ({{order_billing}}) AS bill USING (order_id)
LEFT JOIN shop_payments AS paid USING (order_id)
GROUP BY order_id, status, bill.amount
HAVING difference <> 0
