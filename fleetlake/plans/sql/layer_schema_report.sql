SELECT
    table_name, column_name, ordinal_position::INT AS ordinal,
    CASE data_type
        WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(data_type)
    END AS data_type,
    CASE
        WHEN column_name = 'status' THEN 'status' WHEN column_name ILIKE '%data%' THEN 'date'
        WHEN data_type = 'VARCHAR' THEN 'text' ELSE 'none'
    END AS cleaning_rule
FROM information_schema.columns
WHERE starts_with(table_name, 'loc_') AND table_name <> 'loc_pedido_alteracao'
