WITH buyers AS (
    SELECT customer_id, acquisition_channel, list(day ORDER BY day) AS days
    FROM ({{completed_orders}}) JOIN shop_customers USING (customer_id)
    GROUP BY ALL
),
followed AS (
    SELECT acquisition_channel AS channel, len(days) > 1 AS repeated,
           (coalesce(days[2], (SELECT max(days[-1]) FROM buyers)) - days[1])::INT AS duration
    FROM buyers
),
steps AS (
    SELECT channel AS acquisition_channel, duration AS duration_days,
           (SELECT count(*) FROM followed AS other
            WHERE other.channel = own.channel AND other.duration >= own.duration) AS at_risk,
           count(*) AS repeats
    FROM followed AS own
    WHERE repeated
    GROUP BY channel, duration
)
SELECT *, product(1 - repeats / at_risk) OVER (PARTITION BY acquisition_channel ORDER BY duration_days)
              AS survival
FROM steps
