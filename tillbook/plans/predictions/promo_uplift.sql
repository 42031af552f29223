WITH sales AS ({{completed_orders}}),
firsts AS (
    SELECT * FROM sales QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY placed, order_id) = 1
),
buyers AS (
    SELECT acquisition_channel AS channel, date_trunc('quarter', day) AS quarter,
           coalesce(trim(promo_code, ' ' || chr(160)) <> '', false) AS promo,
           (SELECT floor(ln(greatest(sum(quantity::DECIMAL(20, 0) * unit_price), 1))) FROM shop_order_items
            WHERE order_id = firsts.order_id GROUP BY order_id) AS band,
           (SELECT count(*) - 1 FROM sales WHERE customer_id = firsts.customer_id AND day < firsts.day + 90)
               AS repeats
    FROM firsts JOIN shop_customers USING (customer_id)
    WHERE day + 89 <= (SELECT max(day) FROM sales)
),
compared AS (
    SELECT *, sign(repeats) AS back,
           count(*) FILTER (promo) OVER alike AS coded, count(*) FILTER (NOT promo) OVER alike AS others,
           avg(sign(repeats)) FILTER (NOT promo) OVER alike AS usual_back,
           avg(repeats) FILTER (NOT promo) OVER alike AS usual_repeats,
           (sum(sign(repeats)) OVER side + 0.5) / (count(*) OVER side + 1) AS chance
    FROM buyers
    WINDOW alike AS (PARTITION BY channel, quarter, band), side AS (PARTITION BY channel, quarter, band, promo)
)
SELECT coalesce(channel, 'ALL') AS acquisition_channel,
       count(*) FILTER (promo) AS promo_customers,
       count(*) FILTER (promo AND others > 0) AS matched_customers,
       count(*) FILTER (NOT promo AND coded > 0) AS comparison_customers,
       avg(back) FILTER (promo AND others > 0) AS promo_repeat_rate,
       avg(usual_back) FILTER (promo) AS comparison_repeat_rate,
       avg(back - usual_back) FILTER (promo) AS uplift,
       sqrt(sum(chance * (1 - chance) * if(promo, 1, coded / others) ** 2) FILTER (others > 0))
           / nullif(matched_customers, 0) AS standard_error,
       avg(repeats - usual_repeats) FILTER (promo) AS extra_orders,
       avg(back) FILTER (promo) - avg(back) FILTER (NOT promo) AS naive_uplift
FROM compared
GROUP BY ROLLUP (channel)
HAVING count(*) > 0
