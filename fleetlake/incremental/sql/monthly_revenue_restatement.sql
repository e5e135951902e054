WITH versions (nr_pedido, nr_alteracao, known_at, month_start, vl_total, deleted) AS (
    SELECT nr_pedido, NULL, dt_registro, date_trunc('month', dt_locacao)::DATE, vl_total, false FROM rental_orders
    UNION ALL
    SELECT nr_pedido, nr_alteracao, dt_alteracao, date_trunc('month', dt_locacao)::DATE, vl_total, tp_operacao = 'D'
    FROM order_changes
), counted AS (
    SELECT v.*, true AS at_close
    FROM versions v JOIN (SELECT DISTINCT nr_pedido, month_start AS closing FROM versions) USING (nr_pedido)
    WHERE known_at < closing + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY nr_pedido, closing ORDER BY nr_alteracao DESC NULLS LAST) = 1
        AND month_start = closing
    UNION ALL
    SELECT *, false
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY nr_pedido ORDER BY nr_alteracao DESC NULLS LAST) = 1
)
SELECT
    month_start,
    count(*) FILTER (at_close) AS closed_orders,
    coalesce(sum(vl_total) FILTER (at_close), 0)::DECIMAL(20, 2) AS closed_revenue,
    count(*) FILTER (NOT at_close) AS final_orders,
    coalesce(sum(vl_total) FILTER (NOT at_close), 0)::DECIMAL(20, 2) AS final_revenue,
    (final_revenue - closed_revenue)::DECIMAL(20, 2) AS restated
FROM counted
WHERE NOT deleted AND month_start IS NOT NULL
GROUP BY month_start
