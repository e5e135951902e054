"""Fleet occupancy: utilization, idle time, peak concurrent rentals and transfers between agencies."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.text import ACTIVE
from fleetlake.functions.times import (
    SECONDS_PER_DAY,
    days_between,
    hours_between,
    as_timestamp_ntz,
)
from fleetlake.operators.intervals import merge_periods, seconds_covered_per_month
from fleetlake.operators.ordered import OrderedGroups, previous_row
from fleetlake.operators.relational import known_in
from fleetlake.session import materialize


def _get_rental_intervals(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return rental intervals with a positive duration for known vehicles."""
    return known_in(
        rentals.where(F.col("dt_entrega") > F.col("dt_locacao")), vehicles, "nr_placa"
    ).select(
        F.col("nr_placa").alias("id_veiculo"),
        F.col("dt_locacao").alias("start"),
        F.col("dt_entrega").alias("end"),
    )


def compute_monthly_utilization(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Compute rented days and utilization per known vehicle and month. Overlapping rental time is counted once."""
    rented_days = F.col("seconds") / SECONDS_PER_DAY
    return seconds_covered_per_month(
        _get_rental_intervals(rentals, vehicles), "id_veiculo"
    ).select(
        "id_veiculo",
        "month_start",
        rented_days.alias("rented_days"),
        (rented_days / F.dayofmonth(F.last_day("month_start"))).alias("utilization"),
    )


def find_idle_gaps(
    rentals: DataFrame, vehicles: DataFrame, min_gap: timedelta = timedelta(days=7)
) -> DataFrame:
    """Find idle periods of at least ``min_gap`` between each known vehicle's merged rental intervals."""
    merged_intervals = merge_periods(
        _get_rental_intervals(rentals, vehicles),
        "id_veiculo",
        longest_gap=min_gap - timedelta.resolution,
    )
    previous_end = F.lag("end").over(Window.partitionBy("id_veiculo").orderBy("start"))
    return (
        merged_intervals.select(
            "id_veiculo",
            previous_end.alias("idle_from"),
            F.col("start").alias("idle_to"),
        )
        .where(F.col("idle_from").isNotNull())
        .withColumn("idle_days", days_between("idle_from", "idle_to"))
    )


def find_dormant_vehicles(
    rentals: DataFrame, orders: DataFrame, vehicles: DataFrame, threshold_days: int = 90
) -> DataFrame:
    """Find active vehicles that were never picked up or have had no pick-up for more than ``threshold_days``.

    Days are counted up to the latest pick-up date in ``orders``.
    """
    active_vehicles = (
        vehicles.where(F.col("status") == ACTIVE).select("nr_placa").distinct()
    )
    rental_stats = (
        rentals.where(F.col("dt_locacao").isNotNull())
        .groupBy("nr_placa")
        .agg(
            F.count("*").alias("rental_count"), F.max("dt_locacao").alias("last_pickup")
        )
    )
    as_of_date = orders.agg(F.max(F.to_date("dt_locacao"))).scalar()
    return (
        active_vehicles.join(rental_stats, "nr_placa", "left")
        .select(
            F.col("nr_placa").alias("id_veiculo"),
            F.coalesce("rental_count", F.lit(0)).alias("rental_count"),
            "last_pickup",
            F.datediff(as_of_date, F.to_date("last_pickup")).alias("days_since"),
        )
        .where(F.col("last_pickup").isNull() | (F.col("days_since") > threshold_days))
    )


def compute_agency_daily_peaks(rentals: DataFrame) -> DataFrame:
    """Compute peak concurrent rentals, the time the peak was first reached, and pick-ups per agency and day.

    Days with no open rentals are omitted. A sweep line runs over each day independently, relative to its opening
    count. Opening counts are then derived from a running sum of daily net changes, which limits each window
    partition to one row per second of a day or one row per calendar day.
    """
    agency_window = Window.partitionBy("cd_agencia").orderBy("day")
    daily_occupancy = _compute_daily_occupancy_changes(rentals).withColumns(
        {
            "closing": F.sum("net_change").over(agency_window),
            "next_day": F.lead("day").over(agency_window),
        }
    )
    days_to_fill = F.when(
        F.col("closing") > 0, F.datediff("next_day", "day") - 1
    ).otherwise(0)
    has_events = F.col("later") == 0
    rental_day = F.date_add("day", "later")
    opening_count = F.col("closing") - F.col("net_change")
    return (
        daily_occupancy.withColumn(
            "later", F.explode(F.sequence(F.lit(0), days_to_fill))
        )
        .select(
            "cd_agencia",
            rental_day.alias("rental_day"),
            F.when(has_events, opening_count + F.col("rise"))
            .otherwise(F.col("closing"))
            .alias("peak_out"),
            F.when(has_events, F.col("peak_at"))
            .otherwise(as_timestamp_ntz(rental_day))
            .alias("peak_at"),
            F.when(has_events, F.col("pickups")).otherwise(0).alias("pickups"),
        )
        .where(F.col("peak_out") > 0)
    )


def _compute_daily_occupancy_changes(rentals: DataFrame) -> DataFrame:
    """Summarize occupancy changes for each agency and day with a pick-up or return.

    Includes the net change, the maximum increase over the opening count (``rise``), and when it was first reached.
    """
    events = (
        rentals.where(
            F.col("cd_agencia").isNotNull()
            & (F.col("dt_entrega") > F.col("dt_locacao"))
        )
        .select(
            "cd_agencia",
            F.posexplode(F.array("dt_entrega", "dt_locacao")).alias(
                "is_pickup", "moment"
            ),
        )
        .groupBy("cd_agencia", "moment")
        .agg(
            F.sum(2 * F.col("is_pickup") - 1).alias("change"),
            F.sum("is_pickup").alias("pickups"),
        )
        .withColumn("day", F.to_date("moment"))
    )
    agency_day_window = Window.partitionBy("cd_agencia", "day")
    daily_changes = (
        events.withColumn(
            "level", F.sum("change").over(agency_day_window.orderBy("moment"))
        )
        .withColumn("rise", F.max("level").over(agency_day_window))
        .groupBy("cd_agencia", "day", "rise")
        .agg(
            F.sum("change").alias("net_change"),
            F.sum("pickups").alias("pickups"),
            F.min("moment").alias("first_moment"),
            F.min(F.when(F.col("level") == F.col("rise"), F.col("moment"))).alias(
                "peak_at"
            ),
        )
    )
    midnight = as_timestamp_ntz("day")
    opens_at_peak = (F.col("first_moment") > midnight) & (F.col("rise") <= 0)
    return daily_changes.withColumns(
        {
            "rise": F.when(opens_at_peak, 0).otherwise(F.col("rise")),
            "peak_at": F.when(opens_at_peak, midnight).otherwise(F.col("peak_at")),
        }
    )


def summarize_transfers(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Count transfers of known vehicles per agency pair, with the mean hours between return and next pick-up.

    Transfers with a null or negative duration are counted but excluded from the mean.
    """
    valid_rentals = known_in(
        rentals.dropna(subset=["dt_locacao", "cd_agencia"]), vehicles, "nr_placa"
    ).select("nr_placa", "nr_pedido", "cd_agencia", "dt_locacao", "dt_entrega")
    ordered_rentals = OrderedGroups.of(
        materialize(valid_rentals), ["nr_placa"], ["dt_locacao", "nr_pedido"]
    )
    transfer_hours = hours_between("previous.dt_entrega", "dt_locacao")
    return (
        ordered_rentals.with_measures(previous=previous_row("cd_agencia", "dt_entrega"))
        .rows.where(F.col("previous.cd_agencia") != F.col("cd_agencia"))
        .groupBy(
            F.col("previous.cd_agencia").alias("from_agency"),
            F.col("cd_agencia").alias("to_agency"),
        )
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct("nr_placa").alias("vehicle_count"),
            F.avg(F.when(transfer_hours >= 0, transfer_hours)).alias("mean_hours"),
        )
    )
