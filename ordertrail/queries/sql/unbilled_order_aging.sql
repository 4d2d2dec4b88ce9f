-- uses: conversions
SELECT site_id,
       CASE WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90'
            ELSE '91+' END AS age_band,
       count(*) AS orders, ifnull(sum(event_revenue), 0)::DECIMAL(28, 2) AS revenue,
       min(event_time) AS oldest_time
FROM (SELECT *, DATE '2026-07-01' - event_time::DATE AS age FROM conversions)
WHERE is_valid AND NOT is_billed
GROUP BY ALL
