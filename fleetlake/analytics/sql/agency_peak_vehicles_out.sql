WITH timed AS (
    SELECT * FROM rentals WHERE cd_agencia IS NOT NULL AND dt_entrega > dt_locacao
), moments (cd_agencia, moment, change) AS (
    SELECT cd_agencia, dt_locacao, 1 FROM timed
    UNION ALL SELECT cd_agencia, dt_entrega, -1 FROM timed
    UNION ALL SELECT cd_agencia, unnest(range(min(dt_locacao)::DATE::TIMESTAMP, max(dt_entrega), INTERVAL 1 DAY)), 0
    FROM timed GROUP BY cd_agencia
), levels AS (
    SELECT
        cd_agencia, moment, count(*) FILTER (change = 1) AS started,
        sum(sum(change)) OVER (PARTITION BY cd_agencia ORDER BY moment) AS open_rentals
    FROM moments
    GROUP BY cd_agencia, moment
)
SELECT
    cd_agencia, moment::DATE AS rental_day, max(open_rentals)::BIGINT AS peak_out,
    first(moment ORDER BY open_rentals DESC, moment) AS peak_at, sum(started)::BIGINT AS pickups
FROM levels
GROUP BY ALL
HAVING peak_out > 0
