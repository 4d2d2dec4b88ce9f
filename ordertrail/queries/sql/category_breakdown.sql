-- uses: conversions
SELECT conversion_category, count(*) AS orders,
       round_even(1000 * count(*) / (SELECT count(*) FROM conversions), 0) / 10 AS orders_pct
FROM conversions GROUP BY conversion_category ORDER BY orders DESC
