-- uses: dim_user
SELECT user_id, CASE platform WHEN 'ios' THEN 'iOS' WHEN 'android' THEN 'Android' END AS platform
FROM dim_user
