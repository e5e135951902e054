WITH RECURSIVE teams (leader, member) AS (
    SELECT cd_funcionario, cd_funcionario FROM employees
    UNION
    SELECT leader, cd_funcionario FROM teams JOIN employees ON cd_gerente = member
)
SELECT
    leader AS cd_funcionario, count(DISTINCT member) AS team_size, count(nr_pedido) AS team_orders,
    coalesce(sum(vl_total), 0)::DECIMAL(20, 2) AS team_revenue,
    coalesce(sum(vl_total) FILTER (member = leader), 0)::DECIMAL(20, 2) AS own_revenue
FROM teams LEFT JOIN rental_orders o ON o.cd_funcionario = member
GROUP BY leader
