-- uses: conversions, user_platforms
SELECT event_id, af_order_id, user_id, u.platform, is_valid, is_billed, is_approved,
       if(is_approved AND event_revenue_currency = 'BRL', event_revenue, 0)::DECIMAL(18, 2)
           AS revenue
FROM conversions LEFT JOIN user_platforms u USING (user_id)
