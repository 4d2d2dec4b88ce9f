-- uses: fact_install, linked_conversions
SELECT date_trunc('week', i.install_time)::DATE AS cohort_week, horizon_days,
       count(DISTINCT i.install_key) AS installs,
       count(DISTINCT o.install_key) AS converted_installs, count(event_id) AS orders,
       count(*) FILTER (is_approved) AS approved_orders,
       ifnull(sum(earned), 0)::DECIMAL(28, 2) AS revenue,
       converted_installs / installs AS conversion_rate
FROM (SELECT *, unnest([1, 7, 30]) AS horizon_days FROM fact_install) i
LEFT JOIN linked_conversions o
  ON o.install_key = i.install_key AND o.event_time >= i.install_time
 AND o.event_time < i.install_time + to_days(horizon_days)
WHERE i.install_key IS NOT NULL
GROUP BY cohort_week, horizon_days
