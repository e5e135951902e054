SELECT
    cd_cidade AS id_cidade, nm_cidade AS nome_cidade, cities.cd_estado AS id_estado,
    nm_estado AS nome_estado, sigla_estado
FROM cities LEFT JOIN states USING (cd_estado)
