-- uses: order_events
SELECT * FROM order_events WHERE order_event_seq = 1
