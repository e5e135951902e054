-- Names that all definitions share: the organized tables, one row per key of the master data, and rentals.
WITH rental_orders AS (
    SELECT DISTINCT
        nr_pedido, cd_cliente, cd_agencia, dt_locacao, dt_entrega, vl_total,
        CASE lower(trim(status, ' ')) WHEN 'a' THEN 'Ativo' WHEN 'i' THEN 'Inativo' ELSE 'Desconhecido' END AS status,
        cd_funcionario, dt_registro,
        date_diff('second', dt_locacao, dt_entrega) / 86400 AS qt_dias,
        qt_dias * vl_total AS valor_total_calculado
    FROM loc_pedido_locacao
), order_lines AS (
    SELECT DISTINCT
        nr_pedido, nr_item, lower(trim(nr_placa, ' ')) AS nr_placa, vl_diaria,
        lower(trim(ds_observacao, ' ')) AS ds_observacao
    FROM loc_item_locacao
), order_changes AS (
    SELECT DISTINCT
        nr_alteracao, nr_pedido, tp_operacao, dt_alteracao, cd_cliente, cd_agencia, dt_locacao, dt_entrega, vl_total,
        CASE lower(trim(status, ' ')) WHEN 'a' THEN 'Ativo' WHEN 'i' THEN 'Inativo' ELSE 'Desconhecido' END AS status
    FROM loc_pedido_alteracao
), client_rows AS (
    SELECT DISTINCT
        cd_cliente, lower(trim(nm_cliente, ' ')) AS nm_cliente, cd_tp_cliente,
        lower(trim(nr_habilitacao, ' ')) AS nr_habilitacao, lower(trim(ds_email, ' ')) AS ds_email,
        CASE WHEN regexp_full_match(data_cadastro, ' *\d{4}-\d\d-\d\d *') AND NOT contains(data_cadastro, '0000-')
            THEN try_cast(trim(data_cadastro, ' ') AS DATE) END AS data_cadastro,
        CASE lower(trim(status, ' ')) WHEN 'a' THEN 'Ativo' WHEN 'i' THEN 'Inativo' ELSE 'Desconhecido' END AS status
    FROM loc_cliente
), vehicle_rows AS (
    SELECT DISTINCT
        lower(trim(nr_placa, ' ')) AS nr_placa, cd_modelo,
        lower(trim(tp_automovel, ' ')) AS tp_automovel, lower(trim(tp_combustivel, ' ')) AS tp_combustivel,
        CASE WHEN regexp_full_match(data_aquisicao, ' *\d{4}-\d\d-\d\d *') AND NOT contains(data_aquisicao, '0000-')
            THEN try_cast(trim(data_aquisicao, ' ') AS DATE) END AS data_aquisicao,
        CASE lower(trim(status, ' ')) WHEN 'a' THEN 'Ativo' WHEN 'i' THEN 'Inativo' ELSE 'Desconhecido' END AS status
    FROM loc_veiculo
), model_rows AS (
    SELECT DISTINCT
        cd_modelo, lower(trim(nm_modelo, ' ')) AS nm_modelo, cd_fabricante,
        CASE lower(trim(status, ' ')) WHEN 'a' THEN 'Ativo' WHEN 'i' THEN 'Inativo' ELSE 'Desconhecido' END AS status
    FROM loc_modelo
), employees AS (
    SELECT DISTINCT
        cd_funcionario, lower(trim(nm_funcionario, ' ')) AS nm_funcionario, cd_agencia, cd_gerente,
        CASE WHEN regexp_full_match(data_admissao, ' *\d{4}-\d\d-\d\d *') AND NOT contains(data_admissao, '0000-')
            THEN try_cast(trim(data_admissao, ' ') AS DATE) END AS data_admissao,
        CASE WHEN regexp_full_match(data_desligamento, ' *\d{4}-\d\d-\d\d *')
            AND NOT contains(data_desligamento, '0000-')
            THEN try_cast(trim(data_desligamento, ' ') AS DATE) END AS data_desligamento,
        CASE lower(trim(status, ' ')) WHEN 'a' THEN 'Ativo' WHEN 'i' THEN 'Inativo' ELSE 'Desconhecido' END AS status
    FROM loc_funcionario
), makers AS (
    SELECT DISTINCT cd_fabricante, lower(trim(nm_fabricante, ' ')) AS nm_fabricante FROM loc_fabricante
), client_types AS (
    SELECT DISTINCT cd_tp_cliente, lower(trim(nm_tp_cliente, ' ')) AS nm_tp_cliente FROM loc_tp_cliente
), agencies AS (
    SELECT DISTINCT cd_agencia, lower(trim(nm_agencia, ' ')) AS nm_agencia, cd_cidade FROM loc_agencia
), cities AS (
    SELECT DISTINCT cd_cidade, lower(trim(nm_cidade, ' ')) AS nm_cidade, cd_estado FROM loc_cidade
), states AS (
    SELECT DISTINCT cd_estado, lower(trim(nm_estado, ' ')) AS nm_estado, lower(trim(sigla_estado, ' ')) AS sigla_estado
    FROM loc_estado
), clients AS (
    SELECT cd_cliente, min(COLUMNS(* EXCLUDE cd_cliente)) FROM client_rows GROUP BY cd_cliente
), vehicles AS (
    SELECT nr_placa, min(COLUMNS(* EXCLUDE nr_placa)) FROM vehicle_rows GROUP BY nr_placa
), models AS (
    SELECT cd_modelo, min(COLUMNS(* EXCLUDE cd_modelo)) FROM model_rows GROUP BY cd_modelo
), order_plates AS (
    SELECT *, count(*) OVER (PARTITION BY nr_pedido) AS plate_count
    FROM (SELECT DISTINCT nr_pedido, nr_placa FROM order_lines WHERE nr_placa IS NOT NULL)
), rentals AS (
    SELECT *, vl_total::DOUBLE / plate_count AS amount FROM rental_orders JOIN order_plates USING (nr_pedido)
)
