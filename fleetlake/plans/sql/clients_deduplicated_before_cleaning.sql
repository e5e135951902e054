SELECT
    cd_cliente, lower(trim(nm_cliente, ' ')) AS nm_cliente, cd_tp_cliente,
    lower(trim(nr_habilitacao, ' ')) AS nr_habilitacao, lower(trim(ds_email, ' ')) AS ds_email,
    CASE WHEN regexp_full_match(data_cadastro, ' *\d{4}-\d\d-\d\d *') AND NOT contains(data_cadastro, '0000-')
        THEN try_cast(trim(data_cadastro, ' ') AS DATE) END AS data_cadastro,
    CASE lower(trim(status, ' ')) WHEN 'a' THEN 'Ativo' WHEN 'i' THEN 'Inativo' ELSE 'Desconhecido' END AS status
FROM (SELECT DISTINCT * FROM loc_cliente)
