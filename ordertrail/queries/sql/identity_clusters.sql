WITH RECURSIVE links AS (
    SELECT user_id, nullif(customer_user_id, '') AS account FROM raw_installs WHERE user_id <> ''
    UNION
    SELECT user_id, nullif(customer_user_id, '') FROM raw_events WHERE user_id <> ''
), neighbours AS (
    SELECT DISTINCT a.user_id AS here, b.user_id AS there FROM links a JOIN links b USING (account)
), reached(origin, user_id) AS (
    SELECT user_id, user_id FROM links ANTI JOIN neighbours ON here = user_id AND there < user_id
    UNION
    SELECT origin, there FROM reached JOIN neighbours ON here = user_id AND there > origin
), members AS (
    SELECT user_id, min(origin) AS cluster_id FROM reached GROUP BY user_id
)
SELECT user_id, cluster_id, devices, accounts
FROM members JOIN (
    SELECT cluster_id, count(DISTINCT user_id) AS devices, count(DISTINCT account) AS accounts
    FROM members JOIN links USING (user_id) GROUP BY cluster_id
) USING (cluster_id)
