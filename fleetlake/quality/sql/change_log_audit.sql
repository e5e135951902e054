WITH versions AS (
    SELECT * EXCLUDE (cd_funcionario, dt_registro), 'I' AS tp_operacao, dt_registro AS dt_alteracao
    FROM loc_pedido_locacao
    UNION BY NAME
    SELECT * FROM loc_pedido_alteracao
), with_previous AS (
    SELECT
        *, lag(dt_alteracao) OVER history AS previous_time, lag(content) OVER history AS previous_content,
        coalesce(lag(tp_operacao) OVER history <> 'D', false) AS existed
    FROM (SELECT *, (cd_cliente, cd_agencia, dt_locacao, dt_entrega, vl_total, status) AS content FROM versions)
    WINDOW history AS (PARTITION BY nr_pedido ORDER BY nr_alteracao NULLS FIRST)
)
SELECT
    nr_alteracao, nr_pedido, tp_operacao,
    concat_ws(
        ',',
        CASE WHEN tp_operacao = 'I' AND existed THEN 'insert_of_present_order' END,
        CASE WHEN tp_operacao NOT IN ('I', 'D') AND NOT existed THEN 'update_of_absent_order' END,
        CASE WHEN tp_operacao = 'D' AND NOT existed THEN 'delete_of_absent_order' END,
        CASE WHEN tp_operacao <> 'D' AND existed AND content IS NOT DISTINCT FROM previous_content
            THEN 'changes_nothing' END,
        CASE WHEN dt_alteracao < previous_time THEN 'clock_runs_backwards' END
    ) AS findings
FROM with_previous
WHERE findings <> ''
