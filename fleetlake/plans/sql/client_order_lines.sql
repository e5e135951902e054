SELECT cd_cliente, nm_cliente, cd_tp_cliente, vl_diaria, nr_pedido, nr_item
FROM order_lines JOIN rental_orders USING (nr_pedido) JOIN clients USING (cd_cliente)
