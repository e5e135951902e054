SELECT
    cd_modelo,
    CASE WHEN dt_locacao >= data_aquisicao THEN (dt_locacao::DATE - data_aquisicao) // 365 END::INT AS age_years,
    count(*) AS rental_count, count(DISTINCT nr_placa) AS vehicle_count, coalesce(sum(amount), 0) AS revenue,
    revenue / vehicle_count AS revenue_per_vehicle
FROM rentals JOIN vehicles USING (nr_placa)
GROUP BY cd_modelo, age_years
