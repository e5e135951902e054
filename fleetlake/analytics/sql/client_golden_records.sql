WITH RECURSIVE held AS (
    SELECT cd_cliente, 'licence ' || nr_habilitacao AS token FROM client_rows WHERE trim(nr_habilitacao, '0') <> ''
    UNION
    SELECT cd_cliente, 'address ' || ds_email FROM client_rows WHERE ds_email <> ''
), spokes AS (
    SELECT cd_cliente AS one, min(cd_cliente) OVER (PARTITION BY token) AS other FROM held
), links AS (
    SELECT one, other FROM spokes UNION SELECT other, one FROM spokes
), reached (origin, cd_cliente) AS (
    -- Only a code without a lesser neighbour can be the least of its cluster.
    SELECT cd_cliente, cd_cliente FROM clients ANTI JOIN links ON one = cd_cliente AND other < one
    UNION
    SELECT origin, other FROM reached JOIN links ON one = cd_cliente AND other > origin
), members AS (
    SELECT cd_cliente, min(origin) AS cluster_id FROM reached GROUP BY cd_cliente
), people AS (
    SELECT
        cluster_id, count(DISTINCT cd_cliente) AS cluster_size,
        last(nm_cliente ORDER BY data_cadastro NULLS FIRST, cd_cliente, nm_cliente) FILTER (nm_cliente <> '')
            AS nm_cliente,
        last(ds_email ORDER BY data_cadastro NULLS FIRST, cd_cliente, ds_email) FILTER (ds_email <> '') AS ds_email,
        min(data_cadastro) AS first_sign_up
    FROM members JOIN client_rows USING (cd_cliente)
    GROUP BY cluster_id
), sales AS (
    SELECT cluster_id, count(nr_pedido) AS order_count, coalesce(sum(vl_total), 0)::DECIMAL(20, 2) AS revenue
    FROM members LEFT JOIN rental_orders USING (cd_cliente)
    GROUP BY cluster_id
)
SELECT * FROM people JOIN sales USING (cluster_id)
