WITH deciding AS (
    SELECT * FROM order_changes QUALIFY nr_alteracao = max(nr_alteracao) OVER (PARTITION BY nr_pedido)
)
SELECT *, NULL::BIGINT AS nr_alteracao FROM rental_orders ANTI JOIN deciding USING (nr_pedido)
UNION ALL
SELECT
    nr_pedido, c.cd_cliente, c.cd_agencia, c.dt_locacao, c.dt_entrega, c.vl_total, c.status,
    o.cd_funcionario, o.dt_registro,
    date_diff('second', c.dt_locacao, c.dt_entrega) / 86400 AS new_days, new_days * c.vl_total, nr_alteracao
FROM deciding c LEFT JOIN rental_orders o USING (nr_pedido)
WHERE tp_operacao <> 'D'
