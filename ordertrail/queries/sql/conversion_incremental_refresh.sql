-- uses: conversion_report
SELECT af_order_id, user_id, event_time, event_date, platform, site_id, event_revenue,
       event_revenue_currency, is_valid, is_billed, crm_status, crm_event_revenue, is_approved,
       conversion_category
FROM conversion_report
