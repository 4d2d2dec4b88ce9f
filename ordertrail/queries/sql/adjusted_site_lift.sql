-- uses: converted_installs
WITH RECURSIVE placed AS (
    SELECT site_id, platform, device_model, converted::INT AS hit
    FROM converted_installs WHERE site_id IS NOT NULL
), fit(pass, site_id, lift) AS (
    SELECT DISTINCT 0, site_id, 1::DOUBLE FROM placed
    UNION ALL
    SELECT pass + 1, site_id, (sum(hit) + 5) / (sum(rate) + 5)
    FROM (
        SELECT pass, site_id, hit, sum(hit) OVER segment / sum(lift) OVER segment AS rate
        FROM fit JOIN placed USING (site_id) WHERE pass < 20
        WINDOW segment AS (PARTITION BY platform, device_model)
    )
    GROUP BY pass, site_id
)
SELECT site_id, count(*) AS installs, sum(hit)::BIGINT AS converted_installs, lift
FROM placed JOIN fit USING (site_id) WHERE pass = 20 GROUP BY site_id, lift
