SELECT
    nr_placa AS id_veiculo, cd_modelo AS id_modelo, nm_modelo AS modelo, makers.cd_fabricante AS fabricante_cd,
    nm_fabricante AS fabricante_nome, tp_automovel AS tipo_automovel, tp_combustivel AS tipo_combustivel
FROM vehicles LEFT JOIN models USING (cd_modelo) LEFT JOIN makers USING (cd_fabricante)
