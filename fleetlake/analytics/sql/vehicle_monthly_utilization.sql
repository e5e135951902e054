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
), pieces AS (
    SELECT *, unnest(range(date_trunc('month', since)::TIMESTAMP, until, INTERVAL 1 MONTH)) AS month_begins
    FROM stretches
    WHERE open_rentals > 0
)
SELECT
    nr_placa AS id_veiculo, month_begins::DATE AS month_start,
    sum(date_diff('second', greatest(since, month_begins), least(until, month_begins + INTERVAL 1 MONTH))) / 86400
        AS rented_days,
    rented_days / day(last_day(month_begins)) AS utilization
FROM pieces
GROUP BY nr_placa, month_begins
