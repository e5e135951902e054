"""Fact tables. The three star schema facts are built from rentals and the conformed dimensions.

Dimensions used only to validate a key are semi-joined. Aggregate facts are aggregated before any
dimension join, which reduces join skew from the hot client key and the placeholder plate.
Materialized (``stored``) rentals are cheap to scan twice, so their keys are validated map-side, without a shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.times import month_start
from fleetlake.operators.relational import flag_known, lookup, filter_by_keys
from fleetlake.plans.rentals import rentals_with_unmatched_orders
from fleetlake.sources.partitioned import Partitioning

RENTAL_MONTH = Partitioning("month_start", lambda: month_start("data_locacao"))

DIMENSION_KEYS = {"cd_cliente": "id_cliente", "nr_placa": "id_veiculo"}
RENTAL_COLUMNS = {
    "nr_pedido": "id_locacao",
    "dt_locacao": "data_locacao",
    "dt_entrega": "data_entrega",
    "qt_dias": "quantidade_dias",
    "amount": "valor_total",
    "status": "status_locacao",
    **DIMENSION_KEYS,
    "cd_agencia": "id_agencia",
}
PLACE_COLUMNS = ("id_cidade", "nome_cidade", "id_estado", "nome_estado", "sigla_estado")


def _semi_join_dimensions(
    facts: DataFrame, dim_client: DataFrame, dim_vehicle: DataFrame
) -> DataFrame:
    return lookup(
        lookup(facts, dim_client, "id_cliente", "left_semi"),
        dim_vehicle,
        "id_veiculo",
        "left_semi",
    )


def _filter_by_dimension_keys(
    rentals: DataFrame, dim_client: DataFrame, dim_vehicle: DataFrame
) -> DataFrame:
    return filter_by_keys(
        filter_by_keys(rentals, dim_client, "id_cliente"), dim_vehicle, "id_veiculo"
    )


def revenue_fact(
    rentals: DataFrame,
    dim_client: DataFrame,
    dim_vehicle: DataFrame,
    stored: bool = False,
) -> DataFrame:
    """Sum revenue and rental days by client and vehicle, excluding keys missing from the dimensions."""
    renamed = rentals.withColumnsRenamed(DIMENSION_KEYS)
    totals = (
        (
            _filter_by_dimension_keys(renamed, dim_client, dim_vehicle)
            if stored
            else renamed
        )
        .groupBy("id_cliente", "id_veiculo")
        .agg(
            F.sum("amount").alias("receita_total"),
            F.sum("qt_dias").alias("dias_totais"),
        )
    )
    return (
        totals
        if stored
        else _semi_join_dimensions(totals, dim_client, dim_vehicle).select(
            totals.columns
        )
    )


def rental_fact(
    rentals: DataFrame,
    dim_client: DataFrame,
    dim_vehicle: DataFrame,
    dim_agency: DataFrame,
    stored: bool = False,
) -> DataFrame:
    """Return one row per rental with a matching client, vehicle and agency, including the agency's location."""
    matched = (_filter_by_dimension_keys if stored else _semi_join_dimensions)(
        rentals.withColumnsRenamed(RENTAL_COLUMNS), dim_client, dim_vehicle
    )
    return lookup(matched, dim_agency, "id_agencia").select(
        *RENTAL_COLUMNS.values(),
        "id_cidade",
        "nome_cidade",
        "nome_estado",
        "sigla_estado"
    )


def complete_rental_fact(
    orders: DataFrame,
    lines: DataFrame,
    clients: DataFrame,
    vehicles: DataFrame,
    agencies: DataFrame,
) -> DataFrame:
    """Build an unfiltered rental fact from organized tables, so its amounts reconcile with the total of all orders.

    Three flags mark whether the client, vehicle and agency matched. Rows with all three set are those in ``rental_fact``.
    """
    return (
        rentals_with_unmatched_orders(orders, lines)
        .transform(flag_known, clients, "cd_cliente", "cliente_conhecido")
        .transform(flag_known, vehicles, "nr_placa", "veiculo_conhecido")
        .transform(flag_known, agencies, "cd_agencia", "agencia_conhecida")
        .withColumnsRenamed(RENTAL_COLUMNS)
        .select(
            *RENTAL_COLUMNS.values(),
            "cliente_conhecido",
            "veiculo_conhecido",
            "agencia_conhecida"
        )
    )


def performance_fact(
    rentals: DataFrame,
    dim_vehicle: DataFrame,
    dim_agency: DataFrame,
    stored: bool = False,
) -> DataFrame:
    """Aggregate rental count, days and revenue by vehicle and agency code, excluding unmatched vehicles.

    Each null or unmatched agency code keeps its own row, with a null ``id_agencia``, so its revenue is not lost.
    """
    measures = {
        "quantidade_locacoes": F.count("*"),
        "total_dias_locados": F.sum("qt_dias"),
        "total_receita": F.sum("amount"),
        "media_receita_por_locacao": F.avg("amount"),
    }
    renamed = rentals.withColumnsRenamed(DIMENSION_KEYS)
    totals = (
        (filter_by_keys(renamed, dim_vehicle, "id_veiculo") if stored else renamed)
        .groupBy("id_veiculo", "cd_agencia")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    matched = (
        totals if stored else lookup(totals, dim_vehicle, "id_veiculo", "left_semi")
    )
    agencies = dim_agency.withColumn("cd_agencia", F.col("id_agencia"))
    return lookup(matched, agencies, "cd_agencia", "left").select(
        "id_veiculo", "id_agencia", *measures, *PLACE_COLUMNS
    )
