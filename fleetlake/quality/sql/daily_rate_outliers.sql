WITH rated AS (
    SELECT nr_pedido, nr_item, cd_modelo, vl_diaria
    FROM order_lines JOIN vehicles USING (nr_placa)
    WHERE vl_diaria IS NOT NULL AND cd_modelo IS NOT NULL
), quartiles AS (
    SELECT cd_modelo, rates[(len(rates) + 3) // 4] AS q1, rates[(3 * len(rates) + 3) // 4] AS q3
    FROM (SELECT cd_modelo, list(vl_diaria ORDER BY vl_diaria) AS rates FROM rated GROUP BY cd_modelo)
)
SELECT *
FROM rated JOIN quartiles USING (cd_modelo)
WHERE vl_diaria < q1 - 3 * (q3 - q1) OR vl_diaria > q3 + 3 * (q3 - q1)
