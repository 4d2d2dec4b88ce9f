-- uses: conversions, clean_billing
SELECT event_id, order_id, af_order_id, o.user_id, o.event_revenue AS amount,
       (order_date - event_time::DATE)::INT AS day_gap,
       count(*) OVER (PARTITION BY event_id) = 1 AND count(*) OVER (PARTITION BY order_id) = 1
           AS is_unique
FROM conversions o
JOIN (FROM clean_billing ANTI JOIN conversions ON order_id = af_order_id) line
  ON o.user_id = line.user_id AND o.event_revenue = line.demand_value_lcy
WHERE NOT is_billed AND order_id IS NOT NULL AND abs(order_date - event_time::DATE) <= 1
