-- uses: payout_ledger, billing_upsert
WITH members AS (
    SELECT site_id, date_trunc('month', install_time)::DATE AS cohort_month, install_key,
           install_time::DATE AS born
    FROM fact_install WHERE install_key IS NOT NULL AND site_id IS NOT NULL
), entries AS (
    SELECT site_id, cohort_month, false AS is_order, 0 AS age, 0 AS earned,
           (SELECT ifnull(sum(amount), 0) FROM payout_ledger l WHERE l.install_key = m.install_key)
               AS paid
    FROM members m
    UNION ALL
    SELECT m.site_id, cohort_month, true, greatest(c.event_time::DATE - born, 0),
           ifnull(c.event_revenue, 0),
           (SELECT ifnull(sum(if(kind = 'credit', amount, -amount)), 0)
            FROM payout_ledger l WHERE l.af_order_id = c.af_order_id)
    FROM members m JOIN linked_conversions c USING (install_key)
    JOIN billing_upsert ON order_id = af_order_id
    WHERE is_valid AND status = 'Approved'
), running AS (
    SELECT *, sum(earned - paid) OVER (PARTITION BY site_id, cohort_month ORDER BY age) AS balance
    FROM entries
)
SELECT site_id, cohort_month, count(*) FILTER (NOT is_order) AS installs,
       count(*) FILTER (is_order) AS orders, sum(earned)::DECIMAL(28, 2) AS revenue,
       sum(if(is_order, 0, paid))::DECIMAL(28, 2) AS install_fees,
       sum(if(is_order, paid, 0))::DECIMAL(28, 2) AS commission, sum(paid)::DECIMAL(28, 2) AS spend,
       spend::DOUBLE / installs AS cost_per_install,
       revenue::DOUBLE / nullif(spend, 0) AS return_on_spend,
       (min(age) FILTER (balance >= 0))::INT AS payback_days
FROM running GROUP BY site_id, cohort_month
