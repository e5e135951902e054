"""Historical and point-in-time queries over the raw orders and change log."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.money import MONEY, sum_money
from fleetlake.functions.text import status_label
from fleetlake.functions.times import days_between, timestamp_literal, month_start
from fleetlake.incremental.changes import (
    INITIAL_CHANGE_NUMBER,
    apply_changes,
    get_latest_changes,
    is_delete,
)
from fleetlake.operators.ordered import (
    OrderedGroups,
    next_row,
    previous_row,
    sum_before,
)
from fleetlake.plans.organize import deduplicate_orders

DELETED = "deleted"


def _build_order_versions(orders: DataFrame, change_log: DataFrame) -> DataFrame:
    """Return every version of each order with its ``sequence`` number, ``known_at`` timestamp and state."""
    columns = ["nr_pedido", "sequence", "known_at", "state", "dt_locacao", "vl_total"]
    status = status_label("status")
    state = F.when(is_delete(), DELETED).otherwise(status)
    originals = orders.select(
        "nr_pedido",
        F.lit(INITIAL_CHANGE_NUMBER),
        "dt_registro",
        status,
        "dt_locacao",
        "vl_total",
    )
    changes = change_log.select(
        "nr_pedido", "nr_alteracao", "dt_alteracao", state, "dt_locacao", "vl_total"
    )
    return originals.toDF(*columns).unionByName(changes.toDF(*columns))


def build_status_history(orders: DataFrame, change_log: DataFrame) -> DataFrame:
    """Collapse each order's consecutive same-status versions into numbered validity periods, omitting deleted ones."""
    events = _build_order_versions(orders, change_log).select(
        "nr_pedido", "sequence", "known_at", "state"
    )
    is_live = F.col("state") != DELETED
    transitions = (
        OrderedGroups.of(events.distinct(), ["nr_pedido"], ["sequence"], like=events)
        .with_measures(previous=previous_row("state"))
        .where(~F.col("state").eqNullSafe(F.col("previous.state")))
        .with_measures(
            earlier_periods=sum_before(is_live.cast("int")),
            next_run=next_row("known_at"),
        )
    )
    return transitions.rows.where(is_live).select(
        "nr_pedido",
        (F.col("earlier_periods") + 1).cast("int").alias("version"),
        F.col("state").alias("status"),
        F.col("known_at").alias("valid_from"),
        F.col("next_run.known_at").alias("valid_to"),
        F.col("next_run").isNull().alias("is_current"),
    )


def orders_as_of(orders: DataFrame, change_log: DataFrame, as_of: date) -> DataFrame:
    """Return the organized orders as known just before ``as_of``, for reproducing historical reports."""
    cutoff = timestamp_literal(as_of)
    recorded_orders = deduplicate_orders(orders.where(F.col("dt_registro") < cutoff))
    return apply_changes(
        recorded_orders,
        get_latest_changes(change_log.where(F.col("dt_alteracao") < cutoff)),
    )


def compute_revenue_restatement(orders: DataFrame, change_log: DataFrame) -> DataFrame:
    """Compare each pick-up month's order count and revenue at month-end close with the final figures.

    Only the latest version recorded in a given month can count, so each order is first reduced to one row per month.
    A version was current at close if it had been recorded by then and not yet superseded.
    """

    def latest_value(value: Column) -> Column:
        return F.max_by(value, "sequence")

    revenue_month = F.when(F.col("state") != DELETED, month_start("dt_locacao"))
    later_versions_window = (
        Window.partitionBy("nr_pedido")
        .orderBy(F.desc("last"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    versions = (
        _build_order_versions(orders, change_log)
        .groupBy("nr_pedido", month_start("known_at").alias("known_in"))
        .agg(
            F.max("sequence").alias("last"),
            latest_value(revenue_month).alias("month_start"),
            latest_value(F.col("vl_total")).alias("amount"),
        )
        .withColumn("superseded_in", F.min("known_in").over(later_versions_window))
    )
    month = F.col("month_start")
    amount = F.col("amount")
    is_final = F.col("superseded_in").isNull()
    is_current_at_close = (F.col("known_in") <= month) & (
        is_final | (F.col("superseded_in") > month)
    )
    return (
        versions.where(month.isNotNull())
        .groupBy("month_start")
        .agg(
            F.count_if(is_current_at_close).alias("closed_orders"),
            sum_money(F.when(is_current_at_close, amount)).alias("closed_revenue"),
            F.count_if(is_final).alias("final_orders"),
            sum_money(F.when(is_final, amount)).alias("final_revenue"),
        )
        .where(F.col("closed_orders") + F.col("final_orders") > 0)
        .withColumn(
            "restated", (F.col("final_revenue") - F.col("closed_revenue")).cast(MONEY)
        )
    )


def compute_recording_completeness(
    orders: DataFrame, lag_days: Sequence[int] = (1, 7, 30, 90)
) -> DataFrame:
    """Compute the share of orders recorded within each of ``lag_days`` days of pick-up, per pick-up month.

    Use it to decide when a month's figures are reliable and how long a lookback window late-arriving orders need.
    """
    delay = days_between("dt_locacao", "dt_registro")
    return (
        deduplicate_orders(orders.where(F.col("dt_locacao").isNotNull()))
        .groupBy(month_start("dt_locacao").alias("month_start"))
        .agg(
            F.count("*").alias("order_count"),
            *(
                (F.count_if(delay <= days) / F.count("*")).alias(f"share_by_day_{days}")
                for days in lag_days
            ),
            F.max(delay).alias("longest_delay_days"),
        )
    )
