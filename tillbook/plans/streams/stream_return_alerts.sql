SELECT product_id, window_start, count(*) AS return_count,
       count(*) FILTER (reason = 'damaged') AS damaged_count, sum(refunded_amount) AS refunded_amount
FROM (SELECT *, timezone('UTC', returned_at)::DATE - unnest(range(7))::INT AS window_start FROM shop_returns)
JOIN shop_order_items USING (order_item_id)
GROUP BY ALL
HAVING count(*) >= 3
