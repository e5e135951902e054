WITH order_events (nr_pedido, nr_alteracao, moment, state) AS (
    SELECT nr_pedido, NULL, dt_registro, status FROM rental_orders
    UNION ALL
    SELECT nr_pedido, nr_alteracao, dt_alteracao, if(tp_operacao = 'D', 'deleted', status) FROM order_changes
), run_starts AS (
    SELECT *
    FROM order_events
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY nr_pedido ORDER BY nr_alteracao NULLS FIRST)
), runs AS (
    SELECT *, lead(moment) OVER (PARTITION BY nr_pedido ORDER BY nr_alteracao NULLS FIRST) AS valid_to FROM run_starts
)
SELECT
    nr_pedido, row_number() OVER (PARTITION BY nr_pedido ORDER BY nr_alteracao NULLS FIRST)::INT AS version,
    state AS status, moment AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM runs
WHERE state <> 'deleted'
