-- uses: clean_installs
WITH claims AS (
    SELECT user_id, install_time, kept.site_id, claim.site_id AS rival_site_id,
           ifnull(max(claim.attributed_touch_time), '-infinity') AS touch,
           claim.site_id IS DISTINCT FROM kept.site_id AS is_rival
    FROM clean_installs kept JOIN raw_installs claim USING (user_id, install_time)
    WHERE claim.site_id IS NOT NULL OR kept.site_id IS NULL
    GROUP BY ALL
)
SELECT site_id, rival_site_id, count(*) AS installs,
       count(*) FILTER (NOT EXISTS (
           FROM claims other
           WHERE other.user_id = own.user_id AND other.install_time = own.install_time
             AND (other.touch > own.touch OR other.touch = own.touch
                  AND (NOT other.is_rival OR other.rival_site_id < own.rival_site_id))
       )) AS rival_touched_later
FROM claims own WHERE is_rival
GROUP BY site_id, rival_site_id
