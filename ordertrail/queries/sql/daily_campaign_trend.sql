-- uses: clean_installs, conversions
WITH days AS (
    SELECT day::DATE AS calendar_date, isodow(day) >= 6 AS is_weekend,
           (SELECT count(*) FROM clean_installs WHERE install_date = day) AS installs,
           count(event_id) AS orders, count(*) FILTER (is_valid) AS valid_orders,
           count(*) FILTER (is_approved) AS approved_orders,
           ifnull(sum(earned), 0)::DECIMAL(28, 2) AS revenue
    FROM range(DATE '2026-01-01', DATE '2027-01-01', INTERVAL 1 DAY) AS calendar(day)
    LEFT JOIN conversions ON event_time::DATE = day
    GROUP BY day
)
SELECT *, sum(revenue) OVER (ORDER BY calendar_date ROWS 6 PRECEDING)::DECIMAL(28, 2) AS revenue_7d,
       sum(revenue) OVER (ORDER BY calendar_date)::DECIMAL(28, 2) AS revenue_to_date
FROM days
