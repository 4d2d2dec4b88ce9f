-- uses: first_sends, clean_billing
SELECT ifnull(af_order_id, crm.order_id) AS order_id,
       app.event_revenue AS app_revenue, app.event_revenue_currency AS app_currency,
       crm.event_revenue AS crm_revenue, crm.event_revenue_currency AS crm_currency,
       status AS crm_status,
       CASE WHEN crm.order_id IS NULL THEN 'app_only'
            WHEN af_order_id IS NULL THEN 'crm_only'
            WHEN app_revenue IS NULL OR crm_revenue IS NULL
              OR app_currency IS NULL OR crm_currency IS NULL THEN 'incomplete'
            WHEN app_currency <> crm_currency THEN 'currency_differs'
            WHEN app_revenue <> crm_revenue THEN 'amount_differs'
            ELSE 'equal' END AS outcome,
       if(outcome IN ('amount_differs', 'equal'), app_revenue::DECIMAL(27, 2) - crm_revenue, NULL)
           AS difference
FROM first_sends app FULL JOIN clean_billing crm ON af_order_id = crm.order_id
WHERE ifnull(af_order_id, crm.order_id) IS NOT NULL
