SELECT
    CASE grouping(cd_estado, cd_cidade, cd_agencia)
        WHEN 0 THEN 'agency' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'total'
    END AS level,
    year(dt_locacao)::INT AS ano, cd_estado AS id_estado, cd_cidade AS id_cidade, cd_agencia AS id_agencia,
    count(*) AS order_count, count(DISTINCT cd_cliente) AS client_count,
    coalesce(sum(vl_total), 0)::DECIMAL(20, 2) AS revenue
FROM rental_orders JOIN agencies USING (cd_agencia) LEFT JOIN cities USING (cd_cidade)
GROUP BY ano, ROLLUP (cd_estado, cd_cidade, cd_agencia)
