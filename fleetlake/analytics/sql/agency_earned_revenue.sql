WITH hires AS (
    SELECT *, greatest(dt_entrega, dt_locacao + INTERVAL 1 SECOND) AS ends, (vl_total * 100)::HUGEINT AS cents
    FROM rental_orders
    WHERE dt_locacao IS NOT NULL
), months AS (
    SELECT
        *, date_diff('second', dt_locacao, ends) AS seconds,
        unnest(range(date_trunc('month', dt_locacao)::TIMESTAMP, ends, INTERVAL 1 MONTH)) AS month_begins
    FROM hires
), totals AS (
    SELECT
        cd_agencia, month_begins::DATE AS month_start,
        coalesce(sum(vl_total) FILTER (month_begins <= dt_locacao), 0)::DECIMAL(20, 2) AS billed,
        (coalesce(sum(
            cents * date_diff('second', dt_locacao, least(ends, month_begins + INTERVAL 1 MONTH)) // seconds
            - cents * date_diff('second', dt_locacao, greatest(dt_locacao, month_begins)) // seconds
        ), 0) * 0.01)::DECIMAL(20, 2) AS earned
    FROM months
    GROUP BY cd_agencia, month_begins
)
SELECT *, (sum(billed - earned) OVER (PARTITION BY cd_agencia ORDER BY month_start))::DECIMAL(20, 2) AS deferred
FROM totals
