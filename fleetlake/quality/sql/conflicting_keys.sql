WITH cells AS (
    SELECT 'loc_cliente' AS table_name, cd_cliente AS key_value, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM client_rows)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE cd_cliente)))
    UNION ALL
    SELECT 'loc_veiculo', nr_placa, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM vehicle_rows)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE nr_placa)))
    UNION ALL
    SELECT 'loc_modelo', cd_modelo, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM model_rows)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE cd_modelo)))
), differing AS (
    SELECT table_name, key_value, column_name, count(*) AS versions
    FROM cells
    GROUP BY ALL
    HAVING count(DISTINCT [cell]) > 1
)
SELECT table_name, key_value, versions, string_agg(column_name, ',' ORDER BY column_name) AS differing_columns
FROM differing
GROUP BY ALL
