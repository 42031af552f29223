WITH bookings AS (
    SELECT timezone('UTC', paid_at)::DATE AS day, payment_method AS method, amount FROM shop_payments
    UNION ALL BY NAME
    SELECT timezone('UTC', returned_at)::DATE AS day, refunded_amount FROM shop_returns
),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS ledger_date FROM bookings
),
days AS (
    SELECT ledger_date,
           sum(if(method = 'card', amount, 0)) AS paid_card, sum(if(method = 'sbp', amount, 0)) AS paid_sbp,
           sum(if(method = 'wallet', amount, 0)) AS paid_wallet, sum(if(method = 'cash', amount, 0)) AS paid_cash,
           coalesce(sum(amount), 0) AS paid_total, coalesce(sum(refunded_amount), 0) AS refunded,
           paid_total - refunded AS net_cash
    FROM calendar LEFT JOIN bookings ON day = ledger_date
    GROUP BY ledger_date
)
SELECT *, sum(net_cash) OVER (ORDER BY ledger_date) AS balance FROM days
