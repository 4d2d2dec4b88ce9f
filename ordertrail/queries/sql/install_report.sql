-- uses: fact_install, fact_conversion, dim_user, rejection_labels
SELECT install_key, i.user_id, i.install_time, platform, i.attributed_touch_time,
       ifnull(i.site_id, o.site_id) AS site_id, country_code,
       ['No', 'Yes'][i.attribution_date_ok::INT + 1] AS attribution_date_ok,
       if(event_id IS NULL, 'No', 'Yes') AS has_order, af_order_id, o.event_time AS order_time,
       event_revenue AS order_revenue, event_revenue_currency AS order_currency,
       ['Not OK', 'OK'][is_valid::INT + 1] AS is_valid,
       (SELECT string_agg(reason, ', ' ORDER BY place) FROM rejection_labels
        WHERE NOT [event_id IS NULL OR is_primary_attribution IS TRUE, i.attribution_date_ok,
                   time_zone_ok, order_prefix_ok, geo_ok, currency_ok, article_ok][place])
           AS rejection_reasons,
       ['No', 'Yes'][is_billed::INT + 1] AS is_billed, crm_status,
       strptime(order_date_key::VARCHAR, '%Y%m%d')::DATE AS crm_order_date, crm_event_revenue,
       ['Not OK', 'OK'][is_approved::INT + 1] AS is_approved, conversion_category
FROM fact_install i
LEFT JOIN dim_user USING (user_id)
LEFT JOIN fact_conversion o USING (install_key)
