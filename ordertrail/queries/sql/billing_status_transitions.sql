-- uses: billing_status_history
SELECT a.status AS from_status, b.status AS to_status, count(*) AS changes,
       avg(b.valid_from::DATE - a.valid_from::DATE) AS average_days
FROM billing_status_history a
JOIN billing_status_history b ON a.order_id = b.order_id AND b.version = a.version + 1
GROUP BY ALL
