-- uses: apply_rules
SELECT rule, passed, count(*) AS events
FROM apply_rules
UNPIVOT (passed FOR rule
         IN (attribution_date_ok, order_prefix_ok, geo_ok, article_ok, time_zone_ok))
GROUP BY ALL
