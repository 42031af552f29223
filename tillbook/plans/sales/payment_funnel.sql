WITH states AS (
    SELECT date_trunc('month', timezone('UTC', ordered_at))::DATE AS month, acquisition_channel,
           status = 'completed' AS done,
           (SELECT sum(amount) FROM shop_payments WHERE order_id = o.order_id) AS paid,
           coalesce(bill.amount, 0) AS due
    FROM shop_orders AS o
    JOIN shop_customers USING (customer_id)
    LEFT JOIN ({{order_billing}}) AS bill USING (order_id)
)
SELECT month, acquisition_channel, count(*) AS placed, count(*) FILTER (done) AS completed,
       count(paid) FILTER (done) AS with_payment, count(*) FILTER (done AND paid >= due) AS paid_in_full,
       sum(if(done, greatest(due - coalesce(paid, 0), 0), 0)) AS outstanding
FROM states
GROUP BY ALL
