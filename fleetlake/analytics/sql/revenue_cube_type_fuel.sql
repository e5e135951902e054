SELECT
    grouping(tp_automovel, tp_combustivel, ano)::INT AS rolled_up,
    tp_automovel AS tipo_automovel, tp_combustivel AS tipo_combustivel, ano,
    count(*) AS rental_count, count(DISTINCT nr_placa) AS vehicle_count, coalesce(sum(amount), 0) AS revenue
FROM (SELECT *, year(dt_locacao)::INT AS ano FROM rentals) JOIN vehicles USING (nr_placa)
GROUP BY CUBE (tp_automovel, tp_combustivel, ano)
HAVING count(*) > 0
