-- The orders with their billing line and its verdicts.
-- uses: first_sends, clean_billing
SELECT *, crm_order_id IS NOT NULL AS is_billed,
       is_valid AND (crm_status = 'Approved') IS TRUE AS is_approved,
       CASE (is_valid, is_billed)
           WHEN (true, true) THEN 'Válida e faturada'
           WHEN (true, false) THEN 'Válida e não faturada'
           WHEN (false, true) THEN 'Inválida e faturada'
           WHEN (false, false) THEN 'Inválida e não faturada'
       END AS conversion_category,
       if(is_approved, ifnull(event_revenue, 0), 0) AS earned
FROM first_sends
LEFT JOIN (SELECT COLUMNS('(.*)') AS 'crm_\1' FROM clean_billing) ON crm_order_id = af_order_id
