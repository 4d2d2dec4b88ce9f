-- uses: fact_install, linked_conversions
WITH lives AS (
    SELECT install_key, install_time AS born, date_trunc('week', install_time)::DATE AS cohort_week,
           unnest(range((DATE '2026-06-30' - cohort_week) // 7 + 1))::INT AS week
    FROM fact_install WHERE install_key IS NOT NULL AND install_time < '2026-07-01'
)
SELECT cohort_week, week, count(DISTINCT c.install_key) AS active_installs,
       count(DISTINCT lives.install_key) AS installs, active_installs / installs AS retention
FROM lives LEFT JOIN linked_conversions c
    ON c.install_key = lives.install_key AND event_time >= born AND event_time < '2026-07-01'
   AND date_sub('hour', born, event_time) // 168 = week
GROUP BY cohort_week, week
