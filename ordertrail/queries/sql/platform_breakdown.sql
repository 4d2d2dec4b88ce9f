-- uses: platform_figures
SELECT metric, max(value) FILTER (platform = 'Android') AS android,
       max(value) FILTER (platform = 'iOS') AS ios
FROM platform_figures GROUP BY metric
