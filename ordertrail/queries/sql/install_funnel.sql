-- uses: fact_install, linked_conversions, user_platforms
SELECT user_id, install_time, install_key, platform,
       EXISTS (FROM linked_conversions o WHERE o.install_key = i.install_key) AS has_order,
       EXISTS (FROM linked_conversions o WHERE o.install_key = i.install_key AND is_approved)
           AS has_approved_order
FROM fact_install i LEFT JOIN user_platforms USING (user_id)
