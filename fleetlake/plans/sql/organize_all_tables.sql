SELECT *
FROM (VALUES
    ('loc_pedido_locacao', 'written', (SELECT count(*) FROM loc_pedido_locacao), (SELECT count(*) FROM rental_orders)),
    ('loc_item_locacao', 'written', (SELECT count(*) FROM loc_item_locacao), (SELECT count(*) FROM order_lines)),
    ('loc_cliente', 'written', (SELECT count(*) FROM loc_cliente), (SELECT count(*) FROM client_rows)),
    ('loc_veiculo', 'written', (SELECT count(*) FROM loc_veiculo), (SELECT count(*) FROM vehicle_rows)),
    ('loc_funcionario', 'written', (SELECT count(*) FROM loc_funcionario), (SELECT count(*) FROM employees)),
    ('loc_modelo', 'written', (SELECT count(*) FROM loc_modelo), (SELECT count(*) FROM model_rows)),
    ('loc_fabricante', 'written', (SELECT count(*) FROM loc_fabricante), (SELECT count(*) FROM makers)),
    ('loc_tp_cliente', 'written', (SELECT count(*) FROM loc_tp_cliente), (SELECT count(*) FROM client_types)),
    ('loc_agencia', 'written', (SELECT count(*) FROM loc_agencia), (SELECT count(*) FROM agencies)),
    ('loc_cidade', 'written', (SELECT count(*) FROM loc_cidade), (SELECT count(*) FROM cities)),
    ('loc_estado', 'written', (SELECT count(*) FROM loc_estado), (SELECT count(*) FROM states)),
    ('loc_tp_automovel', 'failed', NULL, NULL),
    ('loc_tp_combustivel', 'failed', NULL, NULL)
) AS report (table_name, outcome, rows_in, rows_out)
