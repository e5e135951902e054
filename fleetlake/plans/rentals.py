"""Rentals, the base grain of every fact table: one row per order and vehicle.

Orders reference vehicles only through their lines. An order's amount is allocated equally across its distinct
plates to avoid double counting, while each vehicle gets the order's full rental duration.
"""

from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators.relational import lookup
from fleetlake.plans.organize import open_organized
from fleetlake.plans.run import REFRESH_LABEL
from fleetlake.schema import LINES, ORDERS, RENTAL_BRIDGE
from fleetlake.sources.lake import Lake
from fleetlake.sources.tables import Tables

# Each line number has one plate, so an order with line numbers from 0 to this limit can hold its plates in one row.
SHORT_ORDER_MAX_LINE_NUMBER = 10_000


class VehicleJoinMode(StrEnum):
    """How orders are joined to vehicles. Legacy reports joined the order number to the plate."""

    LINES = "lines"
    ORDER_NUMBER = "order_number"


def has_only_short_orders(lines: DataFrame) -> bool:
    """Check whether the line numbers guarantee that each order's plates fit in one row, using Parquet statistics."""
    line_number = F.col("nr_item")
    return lines.where(
        line_number.isNull() | ~line_number.between(0, SHORT_ORDER_MAX_LINE_NUMBER)
    ).isEmpty()


def order_plates(lines: DataFrame, orders: DataFrame | None = None) -> DataFrame:
    """Return distinct (order, non-null plate) pairs with the order's ``plate_count``, joined to ``orders`` if given.

    One shuffle is enough if all orders are short. Otherwise plates are counted separately and joined back,
    so no task has to hold an entire order.
    """

    def join_orders(df: DataFrame) -> DataFrame:
        return df if orders is None else df.join(orders, "nr_pedido")

    plates = lines.where(F.col("nr_placa").isNotNull()).select("nr_pedido", "nr_placa")
    if has_only_short_orders(lines):
        plate_sets = join_orders(
            plates.groupBy("nr_pedido").agg(F.collect_set("nr_placa").alias("plates"))
        )
        return (
            plate_sets.withColumn("plate_count", F.size("plates").cast("long"))
            .withColumn("nr_placa", F.explode("plates"))
            .drop("plates")
        )
    distinct_pairs = plates.distinct()
    plate_counts = join_orders(
        distinct_pairs.groupBy("nr_pedido").agg(F.count("*").alias("plate_count"))
    )
    return lookup(distinct_pairs, plate_counts, "nr_pedido")


def rentals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per organized order and plate, with the order columns, ``nr_placa`` and allocated ``amount``."""
    return order_plates(lines, orders).withColumn(
        "amount", F.col("vl_total").cast("double") / F.col("plate_count")
    )


def rentals_with_unmatched_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return ``rentals`` plus one row for each order without plates, with a null plate and the full order amount."""
    plates = lines.where(F.col("nr_placa").isNotNull()).select("nr_pedido", "nr_placa")
    if has_only_short_orders(lines):
        plate_sets = plates.groupBy("nr_pedido").agg(
            F.collect_set("nr_placa").alias("plates")
        )
        joined = orders.join(plate_sets, "nr_pedido", "left").withColumn(
            "plate_count", F.array_size("plates")
        )
        all_rentals = joined.withColumn("nr_placa", F.explode_outer("plates")).drop(
            "plates"
        )
    else:
        unmatched_orders = orders.join(
            plates.select("nr_pedido").distinct(), "nr_pedido", "left_anti"
        )
        all_rentals = order_plates(lines, orders).unionByName(
            unmatched_orders, allowMissingColumns=True
        )
    return all_rentals.withColumn(
        "amount", F.col("vl_total").cast("double") / F.coalesce("plate_count", F.lit(1))
    )


def rentals_by_order_number(orders: DataFrame) -> DataFrame:
    """Return one rental per order with the full amount, using the order number cast to string as the plate."""
    plate = F.col("nr_pedido").cast("string")
    amount = F.col("vl_total").cast("double")
    return orders.withColumns({"nr_placa": plate, "amount": amount})


def rentals_by_numeric_plate_match(orders: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Like ``rentals_by_order_number``, but with SQL-style numeric coercion: order 7 matches plate 007."""
    numeric_plates = vehicles.select(
        "nr_placa", F.col("nr_placa").try_cast("long").alias("nr_pedido")
    ).distinct()
    return orders.join(numeric_plates, "nr_pedido").withColumn(
        "amount", F.col("vl_total").cast("double")
    )


def read_rentals(organized: Tables) -> DataFrame:
    """Build rentals from the organized orders and lines."""
    return rentals(organized.read(ORDERS), organized.read(LINES))


def open_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rentals from a lake or a folder of extracts.

    Reuse the materialized bridge table if it comes from the same refresh as the organized orders and lines,
    which avoids joining the two largest tables.
    """
    lake = Lake.at(spark, data_dir)
    records = (
        lake.query.record(RENTAL_BRIDGE),
        lake.organization.record(ORDERS),
        lake.organization.record(LINES),
    )
    refresh_numbers = {
        record and record.labels.get(REFRESH_LABEL) for record in records
    }
    if len(refresh_numbers) == 1 and None not in refresh_numbers:
        return lake.query.read(RENTAL_BRIDGE)
    return read_rentals(open_organized(spark, data_dir))
