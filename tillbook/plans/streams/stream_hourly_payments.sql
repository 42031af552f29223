SELECT date_trunc('hour', cells['paid_at']::TIMESTAMP) AS hour_start, cells['payment_method'] AS payment_method,
       count(*) AS payment_count, sum(cells['amount']::DECIMAL(12, 2)) AS amount
FROM ({{current_records}})
WHERE table_name = 'payments'
GROUP BY ALL
