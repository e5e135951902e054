WITH timed AS (SELECT nr_pedido, nr_placa, dt_locacao, dt_entrega FROM rentals WHERE dt_entrega > dt_locacao)
SELECT one.*, count(*) AS overlap_count
FROM timed one
JOIN timed other
    ON one.nr_placa = other.nr_placa AND one.nr_pedido <> other.nr_pedido
    AND one.dt_locacao < other.dt_entrega AND other.dt_locacao < one.dt_entrega
GROUP BY ALL
