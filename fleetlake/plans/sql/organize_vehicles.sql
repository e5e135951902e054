SELECT v.*, m.nm_modelo, m.cd_fabricante, m.status AS modelo_status
FROM vehicle_rows v LEFT JOIN models m USING (cd_modelo)
