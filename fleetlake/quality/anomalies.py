"""Anomaly detection for rentals and rates that are well-formed but impossible or implausible."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.ordered import OrderedGroups, sum_before
from fleetlake.operators.quantiles import exact_quantiles
from fleetlake.operators.relational import min_per_key, lookup
from fleetlake.session import materialize


def find_double_bookings(rentals: DataFrame) -> DataFrame:
    """Return rentals that overlap others for the same plate, with an overlap count. Adjacent intervals do not overlap.

    Avoids a self-join by using running counts of each plate's pickups and returns. A rental's overlap count is
    the number of rentals that start before it ends, minus those that have ended by its start, minus one for itself.
    """
    valid_rentals = rentals.where(F.col("dt_entrega") > F.col("dt_locacao"))
    events = materialize(
        valid_rentals.select("nr_placa", "nr_pedido", "dt_locacao", "dt_entrega")
    ).select(
        "nr_placa",
        "nr_pedido",
        F.posexplode(F.array("dt_entrega", "dt_locacao")).alias("is_pickup", "moment"),
    )
    timeline = OrderedGroups.of(
        events, ["nr_placa"], ["moment", "is_pickup", "nr_pedido"]
    ).with_measures(
        started=sum_before("is_pickup"), ended=sum_before(1 - F.col("is_pickup"))
    )
    overlap_delta = F.when(F.col("is_pickup") == 1, -F.col("ended")).otherwise(
        F.col("started") - 1
    )
    return (
        timeline.rows.groupBy("nr_pedido", "nr_placa")
        .agg(
            F.min("moment").alias("dt_locacao"),
            F.max("moment").alias("dt_entrega"),
            F.sum(overlap_delta).alias("overlap_count"),
        )
        .where(F.col("overlap_count") > 0)
    )


def daily_rate_outliers(
    lines: DataFrame, vehicles: DataFrame, iqr_multiplier: int = 3
) -> DataFrame:
    """Return lines whose daily rate is more than ``iqr_multiplier`` IQRs outside their model's exact quartiles."""
    vehicle_models = min_per_key(vehicles, "nr_placa", "cd_modelo").where(
        F.col("cd_modelo").isNotNull()
    )
    priced_lines = lookup(
        lines.where(F.col("vl_diaria").isNotNull()), vehicle_models, "nr_placa"
    )
    quartiles = exact_quantiles(
        priced_lines,
        "cd_modelo",
        "vl_diaria",
        {"q1": Fraction(1, 4), "q3": Fraction(3, 4)},
    )
    tolerance = (F.col("q3") - F.col("q1")) * iqr_multiplier
    return (
        lookup(priced_lines, quartiles, "cd_modelo")
        .where(
            ~F.col("vl_diaria").between(
                F.col("q1") - tolerance, F.col("q3") + tolerance
            )
        )
        .select("nr_pedido", "nr_item", "cd_modelo", "vl_diaria", "q1", "q3")
    )
