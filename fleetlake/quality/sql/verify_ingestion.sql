-- What the check finds right after a faithful ingestion.
SELECT *, source_rows AS copied_rows, true AS same_columns, true AS same_rows
FROM (VALUES
    ('loc_pedido_locacao', (SELECT count(*) FROM loc_pedido_locacao)),
    ('loc_item_locacao', (SELECT count(*) FROM loc_item_locacao)),
    ('loc_cliente', (SELECT count(*) FROM loc_cliente)),
    ('loc_veiculo', (SELECT count(*) FROM loc_veiculo)),
    ('loc_funcionario', (SELECT count(*) FROM loc_funcionario)),
    ('loc_modelo', (SELECT count(*) FROM loc_modelo)),
    ('loc_fabricante', (SELECT count(*) FROM loc_fabricante)),
    ('loc_tp_cliente', (SELECT count(*) FROM loc_tp_cliente)),
    ('loc_agencia', (SELECT count(*) FROM loc_agencia)),
    ('loc_cidade', (SELECT count(*) FROM loc_cidade)),
    ('loc_estado', (SELECT count(*) FROM loc_estado))
) AS tables (table_name, source_rows)
