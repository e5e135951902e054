"""The five conformed dimensions. Each is built from organized tables and has exactly one row per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.relational import min_per_key, lookup


def time_dimension(orders: DataFrame) -> DataFrame:
    """Return distinct rental start dates, plus one all-null row if any order has a null pick-up time."""
    dates = orders.select(F.to_date("dt_locacao").alias("data")).distinct()
    return dates.select(
        "data", F.year("data").alias("ano"), F.month("data").alias("mes")
    )


def client_dimension(clients: DataFrame, client_types: DataFrame) -> DataFrame:
    """Build the client dimension with type code, type name and driving licence number."""
    unique_clients = min_per_key(
        clients, "cd_cliente", "nm_cliente", "cd_tp_cliente", "nr_habilitacao"
    )
    unique_types = min_per_key(client_types, "cd_tp_cliente", "nm_tp_cliente")
    return lookup(unique_clients, unique_types, "cd_tp_cliente", "left").select(
        F.col("cd_cliente").alias("id_cliente"),
        F.col("nm_cliente").alias("nome_cliente"),
        F.col("cd_tp_cliente").alias("id_tipo_cliente"),
        F.col("nm_tp_cliente").alias("tipo_cliente"),
        F.col("nr_habilitacao").alias("numero_habilitacao"),
    )


def vehicle_dimension(
    vehicles: DataFrame, models: DataFrame, makers: DataFrame
) -> DataFrame:
    """Join vehicles to models and makers. Unmatched model codes are kept; unmatched maker codes become null."""
    unique_vehicles = min_per_key(
        vehicles, "nr_placa", "cd_modelo", "tp_automovel", "tp_combustivel"
    )
    unique_makers = min_per_key(makers, "cd_fabricante", "nm_fabricante").withColumn(
        "fabricante_cd", F.col("cd_fabricante")
    )
    model_lookup = min_per_key(models, "cd_modelo", "nm_modelo", "cd_fabricante").join(
        unique_makers, "cd_fabricante", "left"
    )
    return lookup(unique_vehicles, model_lookup, "cd_modelo", "left").select(
        F.col("nr_placa").alias("id_veiculo"),
        F.col("cd_modelo").alias("id_modelo"),
        F.col("nm_modelo").alias("modelo"),
        "fabricante_cd",
        F.col("nm_fabricante").alias("fabricante_nome"),
        F.col("tp_automovel").alias("tipo_automovel"),
        F.col("tp_combustivel").alias("tipo_combustivel"),
    )


def location_dimension(
    cities: DataFrame, states: DataFrame, keep_unknown_state: bool = True
) -> DataFrame:
    """Join cities to states. Unmatched state codes become null unless ``keep_unknown_state`` is true."""
    unique_states = min_per_key(
        states, "cd_estado", "nm_estado", "sigla_estado"
    ).withColumn("known_state", F.col("cd_estado"))
    return (
        min_per_key(cities, "cd_cidade", "nm_cidade", "cd_estado")
        .join(unique_states, "cd_estado", "left")
        .select(
            F.col("cd_cidade").alias("id_cidade"),
            F.col("nm_cidade").alias("nome_cidade"),
            F.col("cd_estado" if keep_unknown_state else "known_state").alias(
                "id_estado"
            ),
            F.col("nm_estado").alias("nome_estado"),
            "sigla_estado",
        )
    )


def agency_dimension(
    agencies: DataFrame, cities: DataFrame, states: DataFrame
) -> DataFrame:
    """Left-join agencies to their city and state, keeping each agency's source city code."""
    locations = location_dimension(cities, states, keep_unknown_state=False)
    return (
        min_per_key(agencies, "cd_agencia", "nm_agencia", "cd_cidade")
        .withColumnsRenamed({"cd_agencia": "id_agencia", "nm_agencia": "nome_agencia"})
        .join(locations, F.col("cd_cidade") == F.col("id_cidade"), "left")
    )
