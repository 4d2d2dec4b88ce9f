-- One row per platform and metric.
-- uses: install_funnel, order_indicators
WITH figures AS (
    SELECT *,
           round_even(1000 * valid_orders / orders, 0) / 10 AS validation_pct,
           round_even(100 * revenue / nullif(approved_orders, 0), 0) / 100 AS average_order_value,
           round_even(1000 * installs_with_order / installs, 0) / 10 AS installs_with_order_pct
    FROM (VALUES ('Android'), ('iOS')) AS platforms(platform)
    LEFT JOIN (
        SELECT platform, count(*) AS installs, count(*) FILTER (has_order) AS installs_with_order
        FROM install_funnel GROUP BY platform
    ) USING (platform)
    LEFT JOIN (
        SELECT platform, count(*) AS orders, count(*) FILTER (is_valid) AS valid_orders,
               count(*) FILTER (is_approved) AS approved_orders, ifnull(sum(revenue), 0) AS revenue
        FROM order_indicators GROUP BY platform
    ) USING (platform)
)
FROM (SELECT platform, COLUMNS(* EXCLUDE platform)::DOUBLE FROM figures)
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE platform)))
