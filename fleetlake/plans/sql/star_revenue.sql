SELECT cd_cliente AS id_cliente, nr_placa AS id_veiculo, sum(amount) AS receita_total, sum(qt_dias) AS dias_totais
FROM rentals SEMI JOIN clients USING (cd_cliente) SEMI JOIN vehicles USING (nr_placa)
GROUP BY ALL
