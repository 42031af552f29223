WITH lines AS (SELECT * FROM ({{sold_lines}}) WHERE day < DATE '2026-01-01'),
months AS (
    SELECT month, date_diff('month', month, DATE '2025-12-01') AS reached, sum(revenue) AS revenue
    FROM lines
    GROUP BY month
),
repaid AS (
    SELECT month, refunded_amount,
           greatest(date_diff('month', month, timezone('UTC', returned_at)), 0) AS age
    FROM shop_returns JOIN lines USING (order_item_id)
    WHERE timezone('UTC', returned_at) < DATE '2026-01-01'
),
shares AS (
    SELECT age, sum(refunded_amount) / nullif((SELECT sum(revenue) FROM months WHERE reached >= age), 0) AS share
    FROM repaid
    GROUP BY age
)
SELECT *, revenue * share_to_come AS reserve
FROM (
    SELECT month, revenue,
           (SELECT coalesce(sum(refunded_amount), 0) FROM repaid WHERE month = months.month) AS refunded,
           (SELECT coalesce(sum(share), 0) FROM shares WHERE age > reached) AS share_to_come
    FROM months
)
