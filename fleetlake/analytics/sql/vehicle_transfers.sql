WITH moves AS (
    SELECT
        nr_placa, lag(cd_agencia) OVER route AS from_agency, cd_agencia AS to_agency,
        date_diff('second', lag(dt_entrega) OVER route, dt_locacao) / 3600 AS hours_between
    FROM rentals SEMI JOIN vehicles USING (nr_placa)
    WHERE dt_locacao IS NOT NULL AND cd_agencia IS NOT NULL
    WINDOW route AS (PARTITION BY nr_placa ORDER BY dt_locacao, nr_pedido)
)
SELECT
    from_agency, to_agency, count(*) AS move_count, count(DISTINCT nr_placa) AS vehicle_count,
    avg(hours_between) FILTER (hours_between >= 0) AS mean_hours
FROM moves
WHERE from_agency <> to_agency
GROUP BY ALL
