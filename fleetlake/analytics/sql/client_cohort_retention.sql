WITH dated AS (
    SELECT *, date_trunc('month', min(dt_locacao) OVER (PARTITION BY cd_cliente))::DATE AS cohort_month
    FROM rental_orders
    WHERE cd_cliente IS NOT NULL AND dt_locacao IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT cd_cliente) AS cohort_size FROM dated GROUP BY cohort_month
)
SELECT
    cohort_month, date_diff('month', cohort_month, dt_locacao)::INT AS months_since,
    count(DISTINCT cd_cliente) AS active_clients, cohort_size, active_clients / cohort_size AS retention,
    coalesce(sum(vl_total), 0)::DECIMAL(20, 2) AS revenue
FROM dated JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
