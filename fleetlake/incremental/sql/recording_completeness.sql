SELECT
    date_trunc('month', dt_locacao)::DATE AS month_start, count(*) AS order_count,
    avg((delay <= 1)::INT) AS share_by_day_1, avg((delay <= 7)::INT) AS share_by_day_7,
    avg((delay <= 30)::INT) AS share_by_day_30, avg((delay <= 90)::INT) AS share_by_day_90,
    max(delay) AS longest_delay_days
FROM (SELECT *, date_diff('second', dt_locacao, dt_registro) / 86400 AS delay FROM rental_orders)
WHERE dt_locacao IS NOT NULL
GROUP BY month_start
