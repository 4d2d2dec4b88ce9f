-- uses: clean_billing, billing_upsert
SELECT disputed.*, kept.status AS kept_status, latest.status AS latest_status,
       ((kept_status = 'Approved') IS TRUE) <> ((latest_status = 'Approved') IS TRUE)
           AS approval_flips
FROM (
    SELECT order_id, count(*) AS row_count, count(DISTINCT [status]) AS statuses,
           min(event_revenue) AS min_revenue, max(event_revenue) AS max_revenue
    FROM raw_billing GROUP BY order_id HAVING count(DISTINCT (status, event_revenue)) > 1
) disputed
JOIN clean_billing kept USING (order_id)
JOIN billing_upsert latest USING (order_id)
