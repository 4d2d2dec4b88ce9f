WITH dated AS (
    SELECT install_time::DATE AS d, 'i' AS feed FROM raw_installs
    UNION ALL SELECT event_time::DATE, 'e' FROM raw_events
    UNION ALL SELECT order_date::DATE, 'b' FROM raw_billing
), days AS (
    SELECT unnest(range(min(d), max(d) + 1, INTERVAL 1 DAY))::DATE AS d
    FROM dated WHERE year(d) = 2026
    UNION SELECT d FROM dated WHERE d IS NOT NULL
)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS calendar_date, year(d)::INT AS year,
       quarter(d)::INT AS quarter, month(d)::INT AS month,
       -- Portuguese names, from January and from Monday.
       ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro',
        'Outubro', 'Novembro', 'Dezembro'][month(d)] AS month_name,
       day(d)::INT AS day, week(d)::INT AS iso_week, isodow(d)::INT AS iso_weekday,
       ['Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado', 'Domingo'][isodow(d)]
           AS day_name,
       isodow(d) >= 6 AS is_weekend, year(d) = 2026 AS in_star,
       count(*) FILTER (feed = 'i') AS installs_rows, count(*) FILTER (feed = 'e') AS events_rows,
       count(*) FILTER (feed = 'b') AS billing_rows
FROM days LEFT JOIN dated USING (d) GROUP BY d
