SELECT
    c.cd_cliente, nm_cliente, cd_tp_cliente, vl_diaria, nr_pedido, nr_item,
    coalesce(o.cd_cliente = c.cd_cliente, false) AS right_client
FROM order_lines LEFT JOIN rental_orders o USING (nr_pedido) JOIN clients c ON c.cd_cliente = nr_pedido
