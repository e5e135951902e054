WITH sides (side, key_value) AS (
    SELECT 'order number', nr_pedido::VARCHAR FROM loc_pedido_locacao
    UNION ALL SELECT 'order client', cd_cliente::VARCHAR FROM loc_pedido_locacao
    UNION ALL SELECT 'line order', nr_pedido::VARCHAR FROM loc_item_locacao
    UNION ALL SELECT 'line plate', lower(trim(nr_placa, ' ')) FROM loc_item_locacao
    UNION ALL SELECT 'client code', cd_cliente::VARCHAR FROM loc_cliente
    UNION ALL SELECT 'vehicle plate', lower(trim(nr_placa, ' ')) FROM loc_veiculo
), audited (join_name, left_side, right_side) AS (
    VALUES
        ('order_as_plate', 'order number', 'vehicle plate'),
        ('client_as_order', 'client code', 'line order'),
        ('order_to_line', 'order number', 'line order'),
        ('line_to_vehicle', 'line plate', 'vehicle plate'),
        ('order_to_client', 'order client', 'client code')
), counted AS (
    SELECT side, key_value, count(*) AS matches FROM sides GROUP BY ALL
)
SELECT
    join_name, count(l.side) AS left_rows, count(matches) AS matched_rows,
    coalesce(sum(matches), 0)::BIGINT AS joined_rows, coalesce(max(matches), 0) AS max_matches
FROM audited
LEFT JOIN sides l ON l.side = left_side
LEFT JOIN counted r ON r.side = right_side AND r.key_value = l.key_value
GROUP BY join_name
