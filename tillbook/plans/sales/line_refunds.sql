SELECT order_item_id, sum(refunded_amount) AS refunded_amount
FROM shop_returns
GROUP BY ALL
