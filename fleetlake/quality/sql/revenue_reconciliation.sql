SELECT
    date_trunc('month', dt_locacao)::DATE AS month_start,
    CASE
        WHEN plate_count IS NULL THEN 'no_plate'
        WHEN clients.cd_cliente IS NULL THEN 'unknown_client'
        WHEN vehicles.nr_placa IS NULL THEN 'unknown_vehicle'
        WHEN agencies.cd_agencia IS NULL THEN 'unknown_agency'
        ELSE 'in_fact'
    END AS fate,
    count(DISTINCT nr_pedido) AS order_count,
    coalesce(sum(vl_total::DOUBLE / coalesce(plate_count, 1)), 0) AS amount
FROM rental_orders
LEFT JOIN order_plates USING (nr_pedido)
LEFT JOIN clients USING (cd_cliente)
LEFT JOIN vehicles USING (nr_placa)
LEFT JOIN agencies USING (cd_agencia)
GROUP BY ALL
