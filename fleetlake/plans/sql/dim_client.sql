SELECT
    cd_cliente AS id_cliente, nm_cliente AS nome_cliente, cd_tp_cliente AS id_tipo_cliente,
    nm_tp_cliente AS tipo_cliente, nr_habilitacao AS numero_habilitacao
FROM clients LEFT JOIN client_types USING (cd_tp_cliente)
