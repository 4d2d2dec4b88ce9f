-- The conversions with their install key and date keys.
-- uses: conversions, fact_install
WITH credited AS (
    SELECT event_id,
           ifnull(arg_max(install_key, i.install_time) FILTER (i.install_time <= c.event_time),
                  arg_min(install_key, i.install_time)) AS install_key
    FROM conversions c JOIN fact_install i USING (user_id)
    GROUP BY event_id
)
SELECT *,
       if(year(event_time) = 2026, strftime(event_time, '%Y%m%d')::INT, NULL) AS event_date_key,
       if(year(crm_order_date) = 2026, strftime(crm_order_date, '%Y%m%d')::INT, NULL)
           AS order_date_key
FROM conversions LEFT JOIN credited USING (event_id)
