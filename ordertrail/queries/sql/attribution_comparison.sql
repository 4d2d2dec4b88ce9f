-- uses: fact_install, linked_conversions
WITH credits AS (
    SELECT earned, unnest([1, 2, 3]) AS way,
           unnest([o.site_id,
                   (SELECT site_id FROM fact_install WHERE install_key = o.install_key),
                   (SELECT site_id FROM fact_install
                    WHERE user_id = o.user_id AND install_time IS NOT NULL
                    ORDER BY install_time LIMIT 1)]) AS site_id
    FROM linked_conversions o WHERE is_approved
)
SELECT site_id, sum(if(way = 1, earned, 0))::DECIMAL(28, 2) AS reported_revenue,
       sum(if(way = 2, earned, 0))::DECIMAL(28, 2) AS last_install_revenue,
       sum(if(way = 3, earned, 0))::DECIMAL(28, 2) AS first_install_revenue
FROM credits GROUP BY site_id
