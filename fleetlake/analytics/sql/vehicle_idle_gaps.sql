WITH moments AS (
    SELECT nr_placa, unnest([dt_locacao, dt_entrega]) AS moment, unnest([1, -1]) AS change
    FROM rentals SEMI JOIN vehicles USING (nr_placa)
    WHERE dt_entrega > dt_locacao
), stretches AS (
    SELECT
        nr_placa, moment AS since, lead(moment) OVER timeline AS until,
        sum(sum(change)) OVER timeline AS open_rentals
    FROM moments
    GROUP BY nr_placa, moment
    WINDOW timeline AS (PARTITION BY nr_placa ORDER BY moment)
)
SELECT
    nr_placa AS id_veiculo, since AS idle_from, until AS idle_to,
    date_diff('second', since, until) / 86400 AS idle_days
FROM stretches
WHERE open_rentals = 0 AND until >= since + INTERVAL 7 DAYS
