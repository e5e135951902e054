SELECT 'loc_cliente_aggregated' AS dataset, count(*) AS row_count, sum(total_clientes)::DOUBLE AS control_total
FROM (SELECT count(*) AS total_clientes FROM clients GROUP BY cd_tp_cliente)
UNION ALL
SELECT 'loc_cliente_joined', count(*), sum(vl_diaria)
FROM order_lines JOIN rental_orders USING (nr_pedido) JOIN clients USING (cd_cliente)
UNION ALL
SELECT 'loc_pedido_locacao_filtered', count(*), sum(vl_total) FROM rental_orders WHERE status = 'Ativo'
UNION ALL
SELECT 'loc_pedido_locacao_calculated', count(*), sum(qt_dias * vl_total) FROM rental_orders
