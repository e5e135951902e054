SELECT
    cd_modelo, nm_modelo AS modelo, nm_fabricante AS fabricante_nome,
    count(DISTINCT vehicles.nr_placa) AS vehicle_count, count(DISTINCT rentals.nr_placa) AS rented_vehicles,
    count(nr_pedido) AS rental_count, coalesce(sum(amount), 0) AS revenue,
    revenue / vehicle_count AS revenue_per_vehicle
FROM vehicles
LEFT JOIN models USING (cd_modelo)
LEFT JOIN makers USING (cd_fabricante)
LEFT JOIN rentals USING (nr_placa)
GROUP BY cd_modelo, nm_modelo, nm_fabricante
