-- Every event with its rule flags and verdicts under the standard policy.
-- uses: event_payloads
SELECT * EXCLUDE (home),
       (home AND ifnull(attributed_touch_time, install_time) < '2025-05-08') IS NOT TRUE
           AS attribution_date_ok,
       NOT home OR starts_with(af_order_id, 'ABR') IS TRUE AS order_prefix_ok,
       (home AND event_country.trim(' ').upper() = 'BR'
             AND profile_country.trim(' ').upper() = 'BR') IS TRUE AS geo_ok,
       if(home, 'BRL', NULL) AS expected_currency,
       (home AND event_revenue_currency = 'BRL' AND af_currency = 'BRL') IS TRUE AS currency_ok,
       contains(lower(event_value), 'purchasecle') IS NOT TRUE AS article_ok,
       (epoch_us(event_time) - epoch_us(time_local)) / 6e7 AS clock_offset_min,
       (home AND clock_offset_min BETWEEN 179 AND 421) IS TRUE AS time_zone_ok,
       attribution_date_ok AND order_prefix_ok AND geo_ok AND currency_ok AND article_ok
           AND time_zone_ok AND is_primary_attribution IS TRUE AS is_valid,
       order_prefix_ok AND currency_ok AND article_ok AND time_zone_ok
           AND (profile_country = 'BR') IS TRUE AS is_clean
FROM (SELECT *, (country_code = 'BR') IS TRUE AS home FROM event_payloads)
