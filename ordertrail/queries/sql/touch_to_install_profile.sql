-- uses: clean_installs
SELECT site_id, count(*) AS installs, count(gap) AS timed_installs,
       count(*) FILTER (gap < 0) AS negative_gaps,
       count(*) FILTER (gap >= 0 AND gap < 10) AS instant_gaps,
       count(*) FILTER (gap > 86400) AS slow_gaps,
       list(gap ORDER BY gap)[(timed_installs + 1) // 2] AS median_seconds,
       list(gap ORDER BY gap)[(timed_installs * 9 + 9) // 10] AS p90_seconds
FROM (
    SELECT site_id, (epoch_us(install_time) - epoch_us(attributed_touch_time)) / 1e6 AS gap
    FROM clean_installs
)
GROUP BY site_id
