SELECT payment_id, order_id, amount, timezone('UTC', p.paid_at) AS paid_at,
       lag(payment_id) OVER alike AS previous_payment_id,
       epoch_us(p.paid_at) - lag(epoch_us(p.paid_at)) OVER alike AS gap_microseconds
FROM shop_payments AS p
WHERE amount > 0
WINDOW alike AS (PARTITION BY order_id, payment_method, amount ORDER BY p.paid_at, payment_id)
QUALIFY gap_microseconds <= 300000000
