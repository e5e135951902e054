WITH cells (table_name, column_name, cell) AS (
    SELECT 'loc_pedido_locacao', * FROM (SELECT COLUMNS(*)::VARCHAR FROM loc_pedido_locacao)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'loc_item_locacao', * FROM (SELECT COLUMNS(*)::VARCHAR FROM loc_item_locacao)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'loc_cliente', * FROM (SELECT COLUMNS(*)::VARCHAR FROM loc_cliente)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'loc_veiculo', * FROM (SELECT COLUMNS(*)::VARCHAR FROM loc_veiculo)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT *, count(*) AS n FROM cells GROUP BY ALL
)
SELECT
    table_name, column_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
    count(cell) AS distinct_count,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
    if(data_type = 'VARCHAR', coalesce(sum(n) FILTER (trim(cell, ' ') = ''), 0), NULL)::BIGINT AS blank_count,
    if(data_type = 'VARCHAR', max(length(cell)), NULL)::INT AS max_length
FROM information_schema.columns LEFT JOIN counted USING (table_name, column_name)
WHERE table_name IN ('loc_pedido_locacao', 'loc_item_locacao', 'loc_cliente', 'loc_veiculo')
GROUP BY table_name, column_name, data_type
