SELECT
    cd_agencia, dt_locacao::DATE AS rental_day, count(*) AS order_count, sum(vl_total)::DECIMAL(20, 2) AS revenue,
    count(*) FILTER (dt_registro > dt_locacao + INTERVAL 24 HOURS) AS late_orders
FROM rental_orders
WHERE dt_locacao IS NOT NULL
GROUP BY ALL
