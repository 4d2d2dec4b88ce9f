-- uses: conversions
SELECT event_id, af_order_id, user_id, customer_user_id, event_time,
       event_time::DATE AS event_date, platform, state, city, site_id, attributed_touch_time,
       install_time, is_primary_attribution, COLUMNS('^event_revenue'),
       if(COLUMNS('^(.*_ok)$'), 'Yes', 'No') AS '\1',
       if(is_valid, 'OK', 'Not OK') AS is_valid, if(is_clean, 'Yes', 'No') AS is_clean,
       if(is_billed, 'Yes', 'No') AS is_billed,
       crm_status, crm_event_revenue, crm_event_revenue_eur,
       if(is_approved, 'OK', 'Not OK') AS is_approved, conversion_category
FROM conversions
