-- uses: clean_installs
SELECT user_id, install_time, row_number() OVER w AS install_number, site_id,
       lag(install_time) OVER w AS previous_install_time, lag(site_id) OVER w AS previous_site_id,
       (epoch_us(install_time) - epoch_us(previous_install_time)) // 1000000 AS gap_seconds,
       site_id IS DISTINCT FROM previous_site_id AS site_changed
FROM clean_installs WHERE user_id IS NOT NULL AND install_time IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY install_time)
QUALIFY install_number > 1
