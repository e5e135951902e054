WITH cells AS (
    SELECT 'loc_pedido_locacao' AS table_name, count(*) OVER () AS table_rows, COLUMNS('^status$|data')
    FROM loc_pedido_locacao
    UNION ALL BY NAME
    SELECT 'loc_cliente' AS table_name, count(*) OVER () AS table_rows, COLUMNS('^status$|data')
    FROM loc_cliente
    UNION ALL BY NAME
    SELECT 'loc_veiculo' AS table_name, count(*) OVER () AS table_rows, COLUMNS('^status$|data')
    FROM loc_veiculo
    UNION ALL BY NAME
    SELECT 'loc_funcionario' AS table_name, count(*) OVER () AS table_rows, COLUMNS('^status$|data')
    FROM loc_funcionario
    UNION ALL BY NAME
    SELECT 'loc_modelo' AS table_name, count(*) OVER () AS table_rows, COLUMNS('^status$|data')
    FROM loc_modelo
)
SELECT table_name, column_name, raw_value, count(*) AS row_count, count(*) / min(table_rows) AS share
FROM cells UNPIVOT (raw_value FOR column_name IN (COLUMNS('^status$|data')))
WHERE CASE column_name
    WHEN 'status' THEN trim(raw_value, ' ') NOT IN ('A', 'a', 'I', 'i')
    ELSE NOT regexp_full_match(raw_value, ' *\d{4}-\d\d-\d\d *')
        OR contains(raw_value, '0000-') OR try_cast(trim(raw_value, ' ') AS DATE) IS NULL
END
GROUP BY ALL
