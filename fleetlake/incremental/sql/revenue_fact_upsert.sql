WITH deciding AS (
    SELECT * FROM order_changes QUALIFY nr_alteracao = max(nr_alteracao) OVER (PARTITION BY nr_pedido)
), final_orders AS (
    SELECT nr_pedido, cd_cliente, dt_locacao, dt_entrega, vl_total
    FROM rental_orders ANTI JOIN deciding USING (nr_pedido)
    UNION ALL
    SELECT nr_pedido, cd_cliente, dt_locacao, dt_entrega, vl_total FROM deciding WHERE tp_operacao <> 'D'
)
SELECT
    cd_cliente AS id_cliente, nr_placa AS id_veiculo, sum(vl_total::DOUBLE / plate_count) AS receita_total,
    sum(date_diff('second', dt_locacao, dt_entrega) / 86400) AS dias_totais
FROM final_orders
JOIN order_plates USING (nr_pedido)
SEMI JOIN clients USING (cd_cliente)
SEMI JOIN vehicles USING (nr_placa)
GROUP BY ALL
