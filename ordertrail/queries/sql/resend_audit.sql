-- uses: order_events
SELECT af_order_id, count(*) AS sends, count(DISTINCT event_value) AS payloads,
       count(DISTINCT user_id) AS users, count(DISTINCT site_id) AS sites,
       min(event_time) AS first_time, max(event_time) AS last_time,
       arg_min(is_valid, order_event_seq) AS first_valid,
       bool_or(is_valid) AND NOT first_valid AS lost_valid_send
FROM order_events WHERE af_order_id IS NOT NULL GROUP BY af_order_id HAVING sends >= 2
