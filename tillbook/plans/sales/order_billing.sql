SELECT order_id, sum(round(revenue, 2)) AS amount
FROM ({{sold_lines}})
GROUP BY ALL
