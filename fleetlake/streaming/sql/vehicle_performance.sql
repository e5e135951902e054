SELECT
    nr_placa AS id_veiculo, count(*) AS quantidade_locacoes, sum(qt_dias) AS total_dias_locados,
    sum(amount) AS total_receita, avg(amount) AS media_receita_por_locacao, max(dt_locacao) AS ultima_locacao
FROM rentals SEMI JOIN vehicles USING (nr_placa)
GROUP BY nr_placa
