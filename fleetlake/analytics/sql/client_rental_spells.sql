WITH hires AS (
    SELECT
        *,
        max(dt_entrega) OVER (
            PARTITION BY cd_cliente ORDER BY dt_locacao, nr_pedido ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS latest_return
    FROM rental_orders
    WHERE cd_cliente IS NOT NULL AND dt_entrega >= dt_locacao
), numbered AS (
    SELECT
        *,
        count(*) FILTER (dt_locacao > latest_return + INTERVAL 24 HOURS)
            OVER (PARTITION BY cd_cliente ORDER BY dt_locacao, nr_pedido) AS spell
    FROM hires
)
SELECT
    cd_cliente, min(dt_locacao) AS spell_start, max(dt_entrega) AS spell_end, count(*) AS order_count,
    coalesce(sum(vl_total), 0)::DECIMAL(20, 2) AS revenue
FROM numbered
GROUP BY cd_cliente, spell
