-- The least raw row of each user and install time, with normalized codes.
SELECT user_id, customer_user_id, attributed_touch_time, install_time,
       install_time::DATE AS install_date, event_time, platform, country_code, state, city,
       site_id, device_category, device_model, os_version, region, operator, carrier, language
FROM (
    SELECT * REPLACE (
        platform.trim(' ').lower() AS platform, country_code.trim(' ').upper() AS country_code,
        state.trim(' ').upper() AS state, operator.trim(' ').upper() AS operator,
        carrier.trim(' ').upper() AS carrier)
    FROM (SELECT unnest(min(r)) FROM raw_installs r GROUP BY user_id, install_time)
)
