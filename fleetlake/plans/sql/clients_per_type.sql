SELECT cd_tp_cliente, count(*) AS total_clientes FROM clients GROUP BY cd_tp_cliente
