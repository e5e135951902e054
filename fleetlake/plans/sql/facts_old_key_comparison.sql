WITH of_fleet AS (
    SELECT * FROM (
        SELECT 'lines' AS way, cd_cliente, cd_agencia, nr_placa, amount FROM rentals
        UNION ALL
        SELECT 'order_number', cd_cliente, cd_agencia, nr_pedido::VARCHAR, vl_total::DOUBLE FROM rental_orders
    ) SEMI JOIN vehicles USING (nr_placa)
), of_clients AS (
    SELECT * FROM of_fleet SEMI JOIN clients USING (cd_cliente)
), facts (link, dataset, amount) AS (
    SELECT way, 'fato_desempenho_veiculo', sum(amount) FROM of_fleet GROUP BY way, nr_placa, cd_agencia
    UNION ALL SELECT way, 'fato_receita', sum(amount) FROM of_clients GROUP BY way, cd_cliente, nr_placa
    UNION ALL SELECT way, 'fato_locacao', amount FROM of_clients SEMI JOIN agencies USING (cd_agencia)
)
SELECT link, dataset, count(facts.link) AS row_count, sum(amount) AS revenue
FROM (VALUES ('lines'), ('order_number')) AS links (link)
CROSS JOIN (VALUES ('fato_desempenho_veiculo'), ('fato_receita'), ('fato_locacao')) AS datasets (dataset)
LEFT JOIN facts USING (link, dataset)
GROUP BY ALL
