SELECT DISTINCT dt_locacao::DATE AS data, year(dt_locacao)::INT AS ano, month(dt_locacao)::INT AS mes
FROM rental_orders
