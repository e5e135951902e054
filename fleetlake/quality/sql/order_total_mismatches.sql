SELECT
    nr_pedido,
    greatest((date_diff('second', dt_locacao, dt_entrega) + 86399) // 86400, 1) AS billed_days,
    daily_total,
    (billed_days * daily_total)::DECIMAL(20, 2) AS expected_total,
    vl_total,
    (vl_total - expected_total)::DECIMAL(20, 2) AS difference
FROM rental_orders
JOIN (
    SELECT nr_pedido, sum(vl_diaria)::DECIMAL(20, 2) AS daily_total
    FROM order_lines
    GROUP BY nr_pedido
    HAVING count(vl_diaria) = count(*)
) USING (nr_pedido)
WHERE dt_entrega >= dt_locacao AND difference <> 0
