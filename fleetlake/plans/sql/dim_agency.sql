SELECT
    cd_agencia AS id_agencia, nm_agencia AS nome_agencia, agencies.cd_cidade, cities.cd_cidade AS id_cidade,
    nm_cidade AS nome_cidade, states.cd_estado AS id_estado, nm_estado AS nome_estado, sigla_estado
FROM agencies LEFT JOIN cities USING (cd_cidade) LEFT JOIN states USING (cd_estado)
