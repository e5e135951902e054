WITH of_fleet AS (SELECT * FROM rentals SEMI JOIN vehicles USING (nr_placa)),
of_clients AS (SELECT * FROM of_fleet SEMI JOIN clients USING (cd_cliente))
SELECT 'dim_cliente' AS dataset, count(*) AS row_count, NULL::DOUBLE AS revenue FROM clients
UNION ALL SELECT 'dim_veiculo', count(*), NULL FROM vehicles
UNION ALL SELECT 'dim_agencia', count(*), NULL FROM agencies
UNION ALL SELECT 'dim_localizacao', count(*), NULL FROM cities
UNION ALL SELECT 'dim_tempo', count(*), NULL FROM (SELECT DISTINCT dt_locacao::DATE FROM rental_orders)
UNION ALL SELECT 'fato_desempenho_veiculo', count(DISTINCT (nr_placa, cd_agencia)), sum(amount) FROM of_fleet
UNION ALL SELECT 'fato_receita', count(DISTINCT (cd_cliente, nr_placa)), sum(amount) FROM of_clients
UNION ALL SELECT 'fato_locacao', count(*), sum(amount) FROM of_clients SEMI JOIN agencies USING (cd_agencia)
