SELECT
    nr_pedido,
    concat_ws(
        ',',
        CASE WHEN clients.cd_cliente IS NULL THEN 'unknown_client' END,
        CASE WHEN agencies.cd_agencia IS NULL THEN 'unknown_agency' END,
        CASE WHEN equipped.nr_pedido IS NULL THEN 'no_vehicle' END,
        CASE WHEN dt_locacao IS NULL OR dt_entrega IS NULL THEN 'missing_time' END,
        CASE WHEN dt_entrega < dt_locacao THEN 'negative_span' END,
        CASE WHEN vl_total IS NULL THEN 'missing_amount' END
    ) AS reasons,
    vl_total
FROM rental_orders
LEFT JOIN clients USING (cd_cliente)
LEFT JOIN agencies USING (cd_agencia)
LEFT JOIN (SELECT DISTINCT nr_pedido FROM order_lines JOIN vehicles USING (nr_placa)) equipped USING (nr_pedido)
WHERE reasons <> ''
