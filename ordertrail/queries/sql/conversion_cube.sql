-- uses: conversions
SELECT grouping(event_month, platform, state, conversion_category)::INT AS rolled_up,
       event_month, platform, state, conversion_category, count(*) AS orders,
       count(DISTINCT user_id) AS buyers, count(*) FILTER (is_approved) AS approved_orders,
       sum(earned)::DECIMAL(28, 2) AS revenue
FROM (
    SELECT * REPLACE (state.trim(' ').upper() AS state),
           date_trunc('month', event_time)::DATE AS event_month
    FROM conversions
)
GROUP BY CUBE (event_month, platform, state, conversion_category)
HAVING count(*) > 0
