-- uses: fact_install, linked_conversions
SELECT site_id, count(has_order) AS installs, count(*) FILTER (has_order) AS installs_with_order,
       count(is_valid) AS orders, count(*) FILTER (is_valid) AS valid_orders,
       count(*) FILTER (is_approved) AS approved_orders,
       ifnull(sum(earned), 0)::DECIMAL(28, 2) AS revenue,
       installs_with_order / nullif(installs, 0) AS conversion_rate,
       valid_orders / nullif(orders, 0) AS validation_rate,
       revenue::DOUBLE / nullif(installs, 0) AS revenue_per_install
FROM (
    SELECT site_id, (install_key IN (SELECT install_key FROM linked_conversions)) IS TRUE
               AS has_order
    FROM fact_install
    UNION ALL BY NAME
    SELECT site_id, is_valid, is_approved, earned FROM linked_conversions
)
GROUP BY site_id
