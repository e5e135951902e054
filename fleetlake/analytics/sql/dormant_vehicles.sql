SELECT
    nr_placa AS id_veiculo, count(dt_locacao) AS rental_count, max(dt_locacao) AS last_pickup,
    ((SELECT max(dt_locacao)::DATE FROM rental_orders) - max(dt_locacao)::DATE)::INT AS days_since
FROM (SELECT DISTINCT nr_placa FROM vehicle_rows WHERE status = 'Ativo') LEFT JOIN rentals USING (nr_placa)
GROUP BY nr_placa
HAVING rental_count = 0 OR days_since > 90
