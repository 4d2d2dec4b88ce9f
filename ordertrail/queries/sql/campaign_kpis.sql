-- uses: conversions, install_funnel
WITH figures AS (
    SELECT *,
           round_even(1000 * valid_orders / nullif(orders, 0), 0) / 10 AS validation_pct,
           round_even(1000 * approved_orders / nullif(valid_orders, 0), 0) / 10
               AS valid_billing_pct,
           round_even(1000 * approved_orders / nullif(orders, 0), 0) / 10 AS final_conversion_pct,
           round_even(100 * revenue / nullif(approved_orders, 0), 0) / 100 AS average_order_value
    FROM (
        SELECT count(*) AS orders, count(*) FILTER (is_valid) AS valid_orders,
               count(*) FILTER (is_billed) AS billed_orders,
               count(*) FILTER (is_approved) AS approved_orders, ifnull(sum(earned), 0) AS revenue
        FROM conversions
    ) POSITIONAL JOIN (
        SELECT count(*) AS installs,
               round_even(1000 * sum(has_order::INT) / installs, 0) / 10
                   AS installs_with_order_pct,
               round_even(1000 * sum(has_approved_order::INT) / installs, 0) / 10
                   AS installs_with_approved_order_pct
        FROM install_funnel
    )
)
FROM (SELECT COLUMNS(*)::DOUBLE FROM figures)
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
