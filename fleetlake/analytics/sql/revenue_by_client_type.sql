SELECT
    cd_tp_cliente, date_trunc('month', dt_locacao)::DATE AS month_start, nm_tp_cliente AS tipo_cliente,
    count(*) AS order_count, count(DISTINCT cd_cliente) AS client_count,
    coalesce(sum(vl_total), 0)::DECIMAL(20, 2) AS revenue,
    coalesce(sum(vl_total) FILTER (o.status = 'Ativo'), 0)::DECIMAL(20, 2) AS revenue_active,
    coalesce(sum(vl_total) FILTER (o.status = 'Inativo'), 0)::DECIMAL(20, 2) AS revenue_inactive,
    coalesce(sum(vl_total) FILTER (o.status = 'Desconhecido'), 0)::DECIMAL(20, 2) AS revenue_unknown
FROM rental_orders o JOIN clients USING (cd_cliente) LEFT JOIN client_types USING (cd_tp_cliente)
GROUP BY ALL
