WITH ingested AS (
    SELECT
        cd_cliente, count(*) AS ingested_rows, count(nm_cliente) + count(nr_habilitacao) + count(ds_email) AS filled,
        bool_and(lower(trim(status, ' ')) IS NOT DISTINCT FROM 'i') AND NOT EXISTS (
            FROM rental_orders WHERE cd_cliente = given.cd_cliente AND dt_locacao >= '2024-01-01'
        ) AS erased
    FROM loc_cliente AS given GROUP BY cd_cliente
), joined AS (
    SELECT cd_cliente, count(*) AS lines FROM order_lines JOIN rental_orders USING (nr_pedido) GROUP BY cd_cliente
)
SELECT
    cd_cliente, erased, if(erased, NULL, nm_cliente) AS nome_cliente, ingested_rows,
    if(erased, 0, filled) AS personal_values, coalesce(lines, 0) AS line_count,
    if(nome_cliente IS NULL, 0, line_count) AS named_lines
FROM clients JOIN ingested USING (cd_cliente) LEFT JOIN joined USING (cd_cliente)
