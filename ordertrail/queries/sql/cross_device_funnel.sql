-- uses: clean_installs, conversions, identity_clusters
WITH bought AS (
    SELECT user_id, cluster_id, event_time
    FROM conversions JOIN identity_clusters USING (user_id) WHERE is_approved
), outcomes AS (
    SELECT site_id, bool_or(b.user_id = i.user_id) AS same_device, count(b.user_id) AS any_device
    FROM (FROM clean_installs JOIN identity_clusters USING (user_id)) i
    LEFT JOIN bought b
      ON b.cluster_id = i.cluster_id AND b.event_time >= install_time
     AND b.event_time < install_time + INTERVAL 720 HOURS
    WHERE install_time IS NOT NULL
    GROUP BY i.user_id, install_time, site_id
)
SELECT site_id, count(*) AS installs, count(*) FILTER (same_device) AS same_device_installs,
       count(*) FILTER (any_device > 0) AS any_device_installs
FROM outcomes GROUP BY site_id
