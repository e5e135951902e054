SELECT cd_agencia, count(*) AS active_orders, coalesce(sum(vl_total), 0)::DECIMAL(20, 2) AS active_amount
FROM (
    SELECT *
    FROM (SELECT * FROM rental_orders UNION ALL BY NAME SELECT * FROM order_changes)
    QUALIFY row_number() OVER (PARTITION BY nr_pedido ORDER BY nr_alteracao DESC NULLS LAST) = 1
)
WHERE status = 'Ativo' AND tp_operacao IS DISTINCT FROM 'D'
GROUP BY cd_agencia
