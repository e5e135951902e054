SELECT
    nr_placa AS id_veiculo, agencies.cd_agencia AS id_agencia,
    quantidade_locacoes, total_dias_locados, total_receita, media_receita_por_locacao,
    cities.cd_cidade AS id_cidade, nm_cidade AS nome_cidade,
    states.cd_estado AS id_estado, nm_estado AS nome_estado, sigla_estado
FROM (
    SELECT
        nr_placa, cd_agencia, count(*) AS quantidade_locacoes, sum(qt_dias) AS total_dias_locados,
        sum(amount) AS total_receita, avg(amount) AS media_receita_por_locacao
    FROM rentals SEMI JOIN vehicles USING (nr_placa)
    GROUP BY ALL
)
LEFT JOIN agencies USING (cd_agencia)
LEFT JOIN cities USING (cd_cidade)
LEFT JOIN states USING (cd_estado)
