WITH sold AS (
    SELECT category, day, sum(revenue) AS money
    FROM ({{sold_lines}}) JOIN shop_products USING (product_id)
    GROUP BY ALL
),
calendar AS (
    SELECT category,
           unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM sold))::DATE AS day
    FROM (SELECT DISTINCT category FROM sold)
),
filled AS (
    SELECT category, day, coalesce(money, 0) AS money FROM calendar LEFT JOIN sold USING (category, day)
),
histories AS (
    SELECT now.category, now.day, now.money, list(past.money ORDER BY past.money) AS history
    FROM filled AS now
    JOIN filled AS past
      ON past.category = now.category AND now.day - past.day IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY ALL
    HAVING count(*) = 8
),
centred AS (SELECT *, (history[4] + history[5]) * 0.5 AS middle FROM histories),
spaced AS (SELECT *, list_sort([abs(past - middle) FOR past IN history]) AS away FROM centred),
assessed AS (SELECT *, (away[4] + away[5]) * 0.5 AS usual FROM spaced)
SELECT category, day AS sales_date, money AS revenue, middle::DOUBLE AS expected, usual::DOUBLE AS spread,
       if(money > middle, 'high', 'low') AS direction
FROM assessed
WHERE usual > 0 AND abs(money - middle) > 5 * usual
