SELECT
    cd_agencia AS id_agencia,
    row_number() OVER (PARTITION BY cd_agencia ORDER BY sum(amount)::DECIMAL(30, 7) DESC, nr_placa)::INT AS ranking,
    nr_placa AS id_veiculo, count(*) AS rental_count, sum(amount) AS revenue
FROM rentals SEMI JOIN vehicles USING (nr_placa) SEMI JOIN agencies USING (cd_agencia)
GROUP BY cd_agencia, nr_placa
HAVING revenue IS NOT NULL
QUALIFY ranking <= 10
