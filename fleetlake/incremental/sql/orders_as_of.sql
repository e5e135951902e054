WITH versions AS (
    SELECT *, dt_registro AS known_at FROM rental_orders
    UNION ALL BY NAME
    SELECT *, dt_alteracao AS known_at FROM order_changes
)
SELECT
    nr_pedido, cd_cliente, cd_agencia, dt_locacao, dt_entrega, vl_total, status,
    date_diff('second', dt_locacao, dt_entrega) / 86400 AS qt_dias,
    date_diff('second', dt_locacao, dt_entrega) / 86400 * vl_total AS valor_total_calculado
FROM versions
WHERE known_at < (SELECT coalesce(date_trunc('year', max(dt_locacao)), DATE '9999-12-31') FROM rental_orders)
QUALIFY row_number() OVER (PARTITION BY nr_pedido ORDER BY nr_alteracao DESC NULLS LAST) = 1
    AND tp_operacao IS DISTINCT FROM 'D'
