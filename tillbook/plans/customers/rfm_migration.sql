WITH buyers AS (
    SELECT as_of, customer_id, max(day) AS latest, count(DISTINCT order_id) AS n, sum(revenue) AS money
    FROM (SELECT *, unnest([DATE '2025-07-01', DATE '2026-01-01']) AS as_of FROM ({{sold_lines}}))
    WHERE day < as_of
    GROUP BY ALL
),
tiled AS (
    SELECT *, 6 - ntile(5) OVER (PARTITION BY as_of ORDER BY latest DESC, customer_id) AS r_score,
           ntile(5) OVER (PARTITION BY as_of ORDER BY n, customer_id) AS f_score
    FROM buyers
),
labelled AS (SELECT * FROM tiled JOIN ({{segment_grid}}) USING (r_score, f_score))
SELECT coalesce(past.segment, 'Not yet buying') AS from_segment, now.segment AS to_segment,
       count(*) AS customers, count(*) / sum(count(*)) OVER (PARTITION BY past.segment) AS from_share,
       sum(now.money - coalesce(past.money, 0)) AS revenue_between
FROM labelled AS now
LEFT JOIN labelled AS past ON past.customer_id = now.customer_id AND past.as_of < now.as_of
WHERE now.as_of = DATE '2026-01-01'
GROUP BY past.segment, now.segment
