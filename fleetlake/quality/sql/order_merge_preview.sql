WITH deciding AS (
    SELECT * FROM order_changes QUALIFY nr_alteracao = max(nr_alteracao) OVER (PARTITION BY nr_pedido)
)
SELECT nr_pedido, 'added' AS difference, NULL::VARCHAR AS changed_columns
FROM deciding ANTI JOIN rental_orders USING (nr_pedido) WHERE tp_operacao <> 'D'
UNION ALL
SELECT nr_pedido, 'removed', NULL FROM deciding SEMI JOIN rental_orders USING (nr_pedido) WHERE tp_operacao = 'D'
UNION ALL
SELECT
    nr_pedido, 'changed',
    concat_ws(
        ',',
        CASE WHEN c.cd_cliente IS DISTINCT FROM o.cd_cliente THEN 'cd_cliente' END,
        CASE WHEN c.cd_agencia IS DISTINCT FROM o.cd_agencia THEN 'cd_agencia' END,
        CASE WHEN c.dt_locacao IS DISTINCT FROM o.dt_locacao THEN 'dt_locacao' END,
        CASE WHEN c.dt_entrega IS DISTINCT FROM o.dt_entrega THEN 'dt_entrega' END,
        CASE WHEN c.vl_total IS DISTINCT FROM o.vl_total THEN 'vl_total' END,
        CASE WHEN c.status <> o.status THEN 'status' END
    ) AS changed
FROM deciding c JOIN rental_orders o USING (nr_pedido)
WHERE tp_operacao <> 'D' AND changed <> ''
