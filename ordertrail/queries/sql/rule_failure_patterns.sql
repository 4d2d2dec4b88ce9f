-- uses: conversions
SELECT is_primary_attribution IS TRUE AS is_primary, attribution_date_ok, order_prefix_ok, geo_ok,
       currency_ok, article_ok, time_zone_ok,
       7 - list_sum([is_primary, attribution_date_ok, order_prefix_ok, geo_ok, currency_ok,
                     article_ok, time_zone_ok]::INT[])::INT AS failed_checks,
       count(*) AS orders, count(*) FILTER (crm_status = 'Approved') AS crm_approved_orders,
       ifnull(sum(event_revenue_eur) FILTER (crm_status = 'Approved'), 0)::DECIMAL(28, 2)
           AS crm_approved_eur
FROM conversions GROUP BY 1, 2, 3, 4, 5, 6, 7
