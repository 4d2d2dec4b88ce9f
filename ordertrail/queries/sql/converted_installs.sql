-- The installs with a user and a time, flagged if an event follows within seven days.
-- uses: clean_installs
SELECT *, EXISTS (FROM raw_events e
                  WHERE e.user_id = i.user_id AND e.event_time >= i.install_time
                    AND e.event_time < i.install_time + INTERVAL 168 HOURS) AS converted
FROM clean_installs i WHERE user_id IS NOT NULL AND install_time IS NOT NULL
