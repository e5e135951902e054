"""Vehicle revenue by model, type, agency and age."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.money import sum_or_zero
from fleetlake.operators.relational import known_in, min_per_key, lookup

# Round revenue before ranking so that floating-point differences from summation order do not break ties.
RANKING_DECIMAL_PLACES = 7


def compute_model_performance(rentals: DataFrame, dim_vehicle: DataFrame) -> DataFrame:
    """Compute fleet size, vehicles ever rented, rentals and revenue per model code, including unknown models."""
    vehicle_totals = rentals.groupBy(F.col("nr_placa").alias("id_veiculo")).agg(
        F.count("*").alias("rentals"), F.sum("amount").alias("amount")
    )
    return (
        dim_vehicle.join(vehicle_totals, "id_veiculo", "left")
        .groupBy(F.col("id_modelo").alias("cd_modelo"), "modelo", "fabricante_nome")
        .agg(
            F.count("*").alias("vehicle_count"),
            F.count("rentals").alias("rented_vehicles"),
            sum_or_zero("rentals").alias("rental_count"),
            sum_or_zero("amount").alias("revenue"),
        )
        .withColumn("revenue_per_vehicle", F.col("revenue") / F.col("vehicle_count"))
    )


def cube_by_type_and_fuel(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Aggregate rentals, distinct vehicles and revenue over a cube of body type, fuel type and year.

    ``rolled_up`` is the grouping ID, a bitmask of the rolled-up dimensions: body type (4), fuel type (2), year (1).
    """
    vehicle_types = min_per_key(
        vehicles, "nr_placa", "tp_automovel", "tp_combustivel"
    ).withColumnsRenamed(
        {"tp_automovel": "tipo_automovel", "tp_combustivel": "tipo_combustivel"}
    )
    vehicle_years = rentals.groupBy("nr_placa", F.year("dt_locacao").alias("ano")).agg(
        F.count("*").alias("rentals"), F.sum("amount").alias("amount")
    )
    dimensions = ["tipo_automovel", "tipo_combustivel", "ano"]
    return (
        vehicle_years.join(vehicle_types, "nr_placa")
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("rentals").alias("rental_count"),
            F.count_distinct("nr_placa").alias("vehicle_count"),
            sum_or_zero("amount").alias("revenue"),
        )
        .select("rolled_up", *dimensions, "rental_count", "vehicle_count", "revenue")
    )


def get_top_vehicles_per_agency(
    rentals: DataFrame, vehicles: DataFrame, agencies: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` known vehicles by revenue for each known agency, breaking ties by lowest plate number.

    Spark applies the top-N limit within each task before the shuffle, so a skewed agency does not overload one task.
    """
    vehicle_revenue = (
        rentals.groupBy("cd_agencia", "nr_placa")
        .agg(F.count("*").alias("rental_count"), F.sum("amount").alias("revenue"))
        .where(F.col("revenue").isNotNull())
        .transform(known_in, vehicles, "nr_placa")
    )
    ranking_window = Window.partitionBy("cd_agencia").orderBy(
        F.round("revenue", RANKING_DECIMAL_PLACES).desc(), "nr_placa"
    )
    top_vehicles = vehicle_revenue.withColumn(
        "ranking", F.row_number().over(ranking_window)
    ).where(F.col("ranking") <= top_n)
    return known_in(top_vehicles, agencies, "cd_agencia").select(
        F.col("cd_agencia").alias("id_agencia"),
        "ranking",
        F.col("nr_placa").alias("id_veiculo"),
        "rental_count",
        "revenue",
    )


def compute_performance_by_age(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Aggregate rentals, vehicles and revenue by model and vehicle age at pick-up, in whole 365-day years.

    Age is null if the purchase or pick-up date is missing, or if the pick-up precedes the purchase.
    """
    vehicle_details = min_per_key(vehicles, "nr_placa", "cd_modelo", "data_aquisicao")
    days_owned = F.datediff(F.to_date("dt_locacao"), "data_aquisicao")
    return (
        lookup(rentals, vehicle_details, "nr_placa")
        .groupBy(
            "cd_modelo",
            F.when(days_owned >= 0, F.floor(days_owned / 365))
            .cast("int")
            .alias("age_years"),
        )
        .agg(
            F.count("*").alias("rental_count"),
            F.count_distinct("nr_placa").alias("vehicle_count"),
            sum_or_zero("amount").alias("revenue"),
        )
        .withColumn("revenue_per_vehicle", F.col("revenue") / F.col("vehicle_count"))
    )
