WITH earning AS (
    SELECT cd_cliente, sum(vl_total)::DECIMAL(20, 2) AS revenue
    FROM rental_orders
    WHERE cd_cliente IS NOT NULL
    GROUP BY cd_cliente
    HAVING revenue > 0
), ranked AS (
    SELECT
        *, row_number() OVER best_first AS ranking, sum(revenue) OVER best_first AS so_far,
        sum(revenue) OVER () AS total
    FROM earning
    WINDOW best_first AS (ORDER BY revenue DESC, cd_cliente)
)
SELECT
    cd_cliente, revenue, ranking, so_far::DOUBLE / total AS cumulative_share,
    CASE
        WHEN (so_far - revenue) * 100 < total * 80 THEN 'A' WHEN (so_far - revenue) * 100 < total * 95 THEN 'B' ELSE 'C'
    END AS abc_class
FROM ranked
