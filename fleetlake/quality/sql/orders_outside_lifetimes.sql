SELECT
    nr_pedido, dt_locacao::DATE AS rental_day,
    concat_ws(
        ',',
        CASE WHEN rental_day < data_cadastro THEN 'before_client_signed_up' END,
        CASE WHEN rental_day < data_admissao THEN 'before_employee_was_hired' END,
        CASE WHEN rental_day > data_desligamento THEN 'after_employee_left' END,
        CASE WHEN rental_day < last_bought THEN 'before_vehicle_was_bought' END
    ) AS reasons
FROM rental_orders
LEFT JOIN clients USING (cd_cliente)
LEFT JOIN employees USING (cd_funcionario)
LEFT JOIN (
    SELECT nr_pedido, max(data_aquisicao) AS last_bought FROM order_lines JOIN vehicles USING (nr_placa) GROUP BY ALL
) USING (nr_pedido)
WHERE reasons <> ''
