SELECT nr_pedido, nr_item, cd_cliente, cd_tp_cliente, dt_locacao, nr_placa, vl_diaria
FROM order_lines JOIN rental_orders USING (nr_pedido) JOIN clients USING (cd_cliente)
