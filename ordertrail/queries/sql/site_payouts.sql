-- uses: payout_ledger
SELECT site_id, date_trunc('month', booked_at)::DATE AS payout_month,
       count(*) FILTER (kind = 'install') AS installs,
       sum(if(kind = 'install', amount, 0))::DECIMAL(28, 2) AS install_fees,
       count(*) FILTER (kind = 'credit') AS credited_orders,
       sum(if(kind = 'credit', amount, 0))::DECIMAL(28, 2) AS commission,
       count(*) FILTER (kind = 'reversal') AS reversed_orders,
       sum(if(kind = 'reversal', amount, 0))::DECIMAL(28, 2) AS clawback,
       count(*) FILTER (price_id IS NULL) AS unpriced_bookings,
       (install_fees + commission - clawback)::DECIMAL(28, 2) AS payout
FROM payout_ledger GROUP BY site_id, payout_month
