SELECT
    nr_pedido AS id_locacao, dt_locacao AS data_locacao, dt_entrega AS data_entrega, qt_dias AS quantidade_dias,
    amount AS valor_total, rentals.status AS status_locacao, cd_cliente AS id_cliente, nr_placa AS id_veiculo,
    cd_agencia AS id_agencia, cities.cd_cidade AS id_cidade, nm_cidade AS nome_cidade, nm_estado AS nome_estado,
    sigla_estado
FROM rentals
JOIN clients USING (cd_cliente)
JOIN vehicles USING (nr_placa)
JOIN agencies USING (cd_agencia)
LEFT JOIN cities USING (cd_cidade)
LEFT JOIN states USING (cd_estado)
