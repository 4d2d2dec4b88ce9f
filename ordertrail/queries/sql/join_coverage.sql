-- uses: order_events
SELECT count(DISTINCT event_id) AS events,
       count(DISTINCT event_id) FILTER (order_id IS NOT NULL) AS matched_events,
       count(*) FILTER (order_id IS NULL) AS unmatched_events, count(*) AS joined_rows
FROM order_events LEFT JOIN raw_billing ON order_id = af_order_id
