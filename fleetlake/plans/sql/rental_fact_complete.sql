SELECT
    nr_pedido AS id_locacao, dt_locacao AS data_locacao, dt_entrega AS data_entrega, qt_dias AS quantidade_dias,
    vl_total::DOUBLE / coalesce(plate_count, 1) AS valor_total, rental_orders.status AS status_locacao,
    cd_cliente AS id_cliente, nr_placa AS id_veiculo, cd_agencia AS id_agencia,
    clients.cd_cliente IS NOT NULL AS cliente_conhecido,
    vehicles.nr_placa IS NOT NULL AS veiculo_conhecido,
    agencies.cd_agencia IS NOT NULL AS agencia_conhecida
FROM rental_orders
LEFT JOIN order_plates USING (nr_pedido)
LEFT JOIN clients USING (cd_cliente)
LEFT JOIN vehicles USING (nr_placa)
LEFT JOIN agencies USING (cd_agencia)
