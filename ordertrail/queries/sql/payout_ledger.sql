-- Every booking with its price and amount.
-- uses: fact_install, linked_conversions, billing_status_history
WITH bookings AS (
    SELECT site_id, install_key, 'install' AS kind, install_time AS booked_at,
           install_time AS priced_at
    FROM fact_install WHERE install_key IS NOT NULL AND attribution_date_ok
    UNION ALL BY NAME
    SELECT site_id, af_order_id, event_revenue, event_time AS priced_at,
           unnest(['credit', 'reversal']) AS kind, unnest([valid_from, valid_to]) AS booked_at
    FROM linked_conversions JOIN billing_status_history ON order_id = af_order_id
    WHERE is_valid AND status = 'Approved'
), periods AS (
    SELECT *, lead(valid_from, 1, 'infinity')
        OVER (PARTITION BY site_id ORDER BY valid_from, price_id) AS valid_to
    FROM site_prices
), priced AS (
    SELECT b.*, price_id, install_fee, event_revenue::DECIMAL(20, 2) * commission_pct AS cents
    FROM bookings b LEFT JOIN periods p
        ON p.site_id = b.site_id AND priced_at >= valid_from AND priced_at < valid_to
    WHERE b.site_id IS NOT NULL AND booked_at IS NOT NULL
)
SELECT *, ifnull(if(kind = 'install', install_fee,
                    if(abs(cents) % 2 = 0.5, trunc(cents), round(cents))::DECIMAL(30, 0) * 0.01),
                 0)::DECIMAL(28, 2) AS amount
FROM priced
