WITH accounts AS (
    SELECT c.customer_id, timezone('UTC', registered_at) AS joined, acquisition_channel,
           count(order_id) AS tried, count(if(status = 'completed', 1, NULL)) AS bought
    FROM shop_customers AS c
    LEFT JOIN shop_orders AS o ON o.customer_id = c.customer_id
        AND timezone('UTC', ordered_at)::DATE - timezone('UTC', registered_at)::DATE BETWEEN 0 AND 89
    GROUP BY ALL
)
SELECT date_trunc('month', joined)::DATE AS registration_month, acquisition_channel, count(*) AS registered,
       count(*) FILTER (tried > 0) AS ordered, count(*) FILTER (bought > 0) AS purchased,
       count(*) FILTER (bought > 1) AS repurchased
FROM accounts
GROUP BY ALL
