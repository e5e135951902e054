WITH orphans (child_table, child_column, missing_value) AS (
    SELECT 'loc_pedido_locacao', 'cd_cliente', cd_cliente::VARCHAR
    FROM loc_pedido_locacao ANTI JOIN clients USING (cd_cliente)
    UNION ALL SELECT 'loc_pedido_locacao', 'cd_agencia', cd_agencia::VARCHAR
    FROM loc_pedido_locacao ANTI JOIN agencies USING (cd_agencia)
    UNION ALL SELECT 'loc_pedido_locacao', 'cd_funcionario', cd_funcionario::VARCHAR
    FROM loc_pedido_locacao ANTI JOIN employees USING (cd_funcionario)
    UNION ALL SELECT 'loc_item_locacao', 'nr_pedido', nr_pedido::VARCHAR
    FROM loc_item_locacao ANTI JOIN rental_orders USING (nr_pedido)
    UNION ALL SELECT 'loc_item_locacao', 'nr_placa', nr_placa::VARCHAR
    FROM (SELECT lower(trim(nr_placa, ' ')) AS nr_placa FROM loc_item_locacao) ANTI JOIN vehicles USING (nr_placa)
    UNION ALL SELECT 'loc_cliente', 'cd_tp_cliente', cd_tp_cliente::VARCHAR
    FROM loc_cliente ANTI JOIN client_types USING (cd_tp_cliente)
    UNION ALL SELECT 'loc_veiculo', 'cd_modelo', cd_modelo::VARCHAR
    FROM loc_veiculo ANTI JOIN models USING (cd_modelo)
    UNION ALL SELECT 'loc_modelo', 'cd_fabricante', cd_fabricante::VARCHAR
    FROM loc_modelo ANTI JOIN makers USING (cd_fabricante)
    UNION ALL SELECT 'loc_agencia', 'cd_cidade', cd_cidade::VARCHAR
    FROM loc_agencia ANTI JOIN cities USING (cd_cidade)
    UNION ALL SELECT 'loc_cidade', 'cd_estado', cd_estado::VARCHAR
    FROM loc_cidade ANTI JOIN states USING (cd_estado)
)
SELECT *, count(*) AS row_count FROM orphans GROUP BY ALL
