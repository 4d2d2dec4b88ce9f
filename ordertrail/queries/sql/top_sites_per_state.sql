-- uses: conversions
SELECT state,
       row_number() OVER (PARTITION BY state ORDER BY revenue DESC, site_id)::INT AS site_rank,
       site_id, approved_orders, revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY state), 0) AS revenue_share
FROM (
    SELECT state.trim(' ').upper() AS state, site_id, count(*) AS approved_orders,
           sum(earned)::DECIMAL(28, 2) AS revenue
    FROM conversions WHERE is_approved AND state IS NOT NULL AND site_id IS NOT NULL GROUP BY 1, 2
)
QUALIFY site_rank <= 3
