WITH cells (table_name, row_key, row_values) AS (
    SELECT 'loc_pedido_locacao', nr_pedido::VARCHAR, [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM loc_pedido_locacao)
    UNION ALL SELECT 'loc_item_locacao', (nr_pedido, nr_item)::VARCHAR, [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM loc_item_locacao)
    UNION ALL SELECT 'loc_cliente', cd_cliente::VARCHAR, [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM loc_cliente)
    UNION ALL SELECT 'loc_veiculo', nr_placa::VARCHAR, [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM loc_veiculo)
    UNION ALL SELECT 'loc_funcionario', cd_funcionario::VARCHAR, [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM loc_funcionario)
    UNION ALL SELECT 'loc_modelo', cd_modelo::VARCHAR, [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM loc_modelo)
    UNION ALL SELECT 'loc_fabricante', cd_fabricante::VARCHAR, [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM loc_fabricante)
    UNION ALL SELECT 'loc_tp_cliente', cd_tp_cliente::VARCHAR, [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM loc_tp_cliente)
    UNION ALL SELECT 'loc_agencia', cd_agencia::VARCHAR, [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM loc_agencia)
    UNION ALL SELECT 'loc_cidade', cd_cidade::VARCHAR, [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM loc_cidade)
    UNION ALL SELECT 'loc_estado', cd_estado::VARCHAR, [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM loc_estado)
), table_names (table_name) AS (
    VALUES
        ('loc_pedido_locacao'), ('loc_item_locacao'), ('loc_cliente'), ('loc_veiculo'), ('loc_funcionario'),
        ('loc_modelo'), ('loc_fabricante'), ('loc_tp_cliente'), ('loc_agencia'), ('loc_cidade'), ('loc_estado')
)
SELECT
    table_name,
    count(row_values) AS raw_rows,
    count(DISTINCT row_values) AS distinct_rows,
    count(DISTINCT [lower(trim(cell, ' ')) FOR cell IN row_values]) AS cleaned_rows,
    count(DISTINCT lower(trim(row_key, ' '))) AS distinct_keys
FROM table_names LEFT JOIN cells USING (table_name)
GROUP BY table_name
