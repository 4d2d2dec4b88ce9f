-- uses: conversions
SELECT policy_id, policy_name, count(*) FILTER (country_code = market) AS market_orders,
       count(*) FILTER (passes) AS valid_orders,
       count(*) FILTER (passes AND NOT is_valid) AS gained_orders,
       count(*) FILTER (is_valid AND NOT passes) AS lost_orders,
       count(*) FILTER (paid) AS approved_orders,
       ifnull(sum(event_revenue) FILTER (paid), 0)::DECIMAL(28, 2) AS revenue
FROM (
    SELECT *,
           (country_code = market AND is_primary_attribution
            AND coalesce(attributed_touch_time, install_time, cutoff) >= cutoff
            AND starts_with(af_order_id, order_prefix)
            AND event_country.trim(' ').upper() = market
            AND profile_country.trim(' ').upper() = market
            AND event_revenue_currency = currency AND af_currency = currency
            AND NOT contains(lower(event_value), lower(blocked_token))
            AND clock_offset_min BETWEEN min_offset_min AND max_offset_min) IS TRUE AS passes,
           passes AND crm_status = approved_status AS paid
    FROM campaign_policies LEFT JOIN conversions ON country_code = market OR is_valid
)
GROUP BY policy_id, policy_name
