-- uses: first_sends, rejection_labels
SELECT reason, orders,
       round_even(1000 * orders / (SELECT nullif(count(*), 0) FROM first_sends), 0) / 10
           AS orders_pct
FROM (
    SELECT reason,
           (SELECT count(*) FROM first_sends
            WHERE [is_primary_attribution, attribution_date_ok, time_zone_ok, order_prefix_ok,
                   geo_ok, currency_ok, article_ok][place] IS NOT TRUE) AS orders
    FROM rejection_labels
)
ORDER BY orders DESC
