-- uses: first_sends
SELECT event_id, af_order_id, user_id, event_time, count(*) OVER w AS window_orders,
       ifnull(sum(event_revenue_eur) OVER w, 0)::DECIMAL(28, 2) AS window_eur
FROM first_sends WHERE user_id IS NOT NULL AND event_time IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY event_time RANGE INTERVAL 600 SECONDS PRECEDING)
QUALIFY window_orders >= 4
