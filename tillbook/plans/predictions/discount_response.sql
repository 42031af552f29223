SELECT category, count(*) AS line_count,
       if(count(DISTINCT discount_pct) > 1, regr_intercept(quantity, discount_pct), NULL) AS intercept,
       if(count(DISTINCT discount_pct) > 1, regr_slope(quantity, discount_pct), NULL) AS slope,
       if(count(DISTINCT discount_pct) > 1 AND count(DISTINCT quantity) > 1,
          regr_r2(quantity, discount_pct), NULL) AS r_squared
FROM ({{sold_lines}}) JOIN shop_products USING (product_id)
GROUP BY ALL
