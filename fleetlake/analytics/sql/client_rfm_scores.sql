WITH figures AS (
    SELECT
        cd_cliente, (max(max(dt_locacao::DATE)) OVER () - max(dt_locacao::DATE))::INT AS recency_days,
        count(*) AS order_count, coalesce(sum(vl_total), 0)::DECIMAL(20, 2) AS spend
    FROM rental_orders
    WHERE cd_cliente IS NOT NULL AND dt_locacao IS NOT NULL
    GROUP BY cd_cliente
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS m_score
FROM figures
