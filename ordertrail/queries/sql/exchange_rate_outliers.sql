-- uses: first_sends, clean_billing
WITH crm AS (
    SELECT event_revenue_currency.trim(' ').upper() AS currency, last_day(order_date) AS month,
           event_revenue::DOUBLE / nullif(event_revenue_eur, 0) AS rate
    FROM clean_billing
), usual AS (
    SELECT currency, month, list(rate ORDER BY rate)[(count(rate) + 1) // 2] AS usual_rate
    FROM crm GROUP BY currency, month
), app AS (
    SELECT *, event_revenue_currency.trim(' ').upper() AS currency, last_day(event_time) AS month,
           event_revenue::DOUBLE / nullif(event_revenue_eur, 0) AS implied_rate
    FROM first_sends
)
SELECT af_order_id, event_time, is_valid, currency, event_revenue, event_revenue_eur, implied_rate,
       usual_rate,
       CASE WHEN event_revenue = 0 OR event_revenue_eur = 0 THEN 'zero_amount'
            WHEN usual_rate IS NULL OR usual_rate = 0 THEN 'no_crm_rate'
            WHEN abs(implied_rate / usual_rate - 1) > 0.1 THEN 'rate_differs' END AS reason
FROM app LEFT JOIN usual USING (currency, month)
WHERE currency IS NOT NULL AND month IS NOT NULL AND reason IS NOT NULL
  AND sign(abs(event_revenue)) + sign(abs(event_revenue_eur)) > 0
