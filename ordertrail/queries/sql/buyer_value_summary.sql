-- uses: conversions
WITH paced AS (
    SELECT *, epoch_us(event_time)
            - epoch_us(lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)) AS pause
    FROM conversions WHERE is_approved AND user_id IS NOT NULL
), buyers AS (
    SELECT user_id, count(*) AS approved_orders, sum(earned)::DECIMAL(28, 2) AS revenue,
           min(event_time) AS first_time, max(event_time) AS last_time,
           max(pause) // 1000000 AS longest_pause_seconds
    FROM paced GROUP BY user_id
)
SELECT *, row_number() OVER w AS revenue_rank,
       (sum(revenue) OVER w)::DOUBLE / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM buyers WINDOW w AS (ORDER BY revenue DESC, user_id)
