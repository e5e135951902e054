WITH dated AS (
    SELECT cd_agencia, date_trunc('month', dt_locacao)::DATE AS month_start, vl_total
    FROM rental_orders
    WHERE cd_agencia IS NOT NULL AND dt_locacao IS NOT NULL
), calendar AS (
    SELECT
        cd_agencia,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM dated
    GROUP BY cd_agencia
), monthly AS (
    SELECT cd_agencia, month_start, coalesce(sum(vl_total), 0)::DECIMAL(20, 2) AS revenue
    FROM calendar LEFT JOIN dated USING (cd_agencia, month_start)
    GROUP BY ALL
)
SELECT
    m.*,
    sum(m.revenue) OVER (PARTITION BY m.cd_agencia, year(m.month_start) ORDER BY m.month_start)::DECIMAL(20, 2)
        AS year_to_date,
    CASE WHEN p.revenue > 0 THEN (m.revenue - p.revenue)::DOUBLE / p.revenue END AS month_growth,
    CASE WHEN y.revenue > 0 THEN (m.revenue - y.revenue)::DOUBLE / y.revenue END AS year_growth
FROM monthly m
LEFT JOIN monthly p ON p.cd_agencia = m.cd_agencia AND p.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.cd_agencia = m.cd_agencia AND y.month_start = m.month_start - INTERVAL 1 YEAR
