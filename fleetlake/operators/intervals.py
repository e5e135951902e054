"""Operators on periods: rows with a key and the timestamps ``start`` and ``end``.

All window partitions here are bounded by the time range. Periods with the same start are pre-aggregated map-side,
so each key and month has at most one row per second, regardless of key skew.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.times import (
    interval_literal,
    month_index,
    month_start,
    seconds_between,
    as_timestamp_ntz,
)


def merge_periods(
    periods: DataFrame, key: str, longest_gap: timedelta, sums: Sequence[str] = ()
) -> DataFrame:
    """Merge each key's periods that overlap or are at most ``longest_gap`` apart, summing the ``sums`` columns.

    Periods are first merged within their start month, then the few remaining periods are merged across months.
    """
    agg_exprs = [
        F.max("end").alias("end"),
        *(F.sum(column).alias(column) for column in sums),
    ]

    def merge_within_groups(df: DataFrame, *keys: str) -> DataFrame:
        is_new_period = F.coalesce(
            F.col("start") > _latest_earlier_end(*keys) + interval_literal(longest_gap),
            F.lit(True),
        )
        merged_start = F.max(F.when(F.col("_opens"), F.col("start"))).over(
            Window.partitionBy(*keys).orderBy("start")
        )
        return (
            df.withColumn("_opens", is_new_period)
            .withColumn("start", merged_start)
            .groupBy(*keys, "start")
            .agg(*agg_exprs)
        )

    preaggregated_df = (
        periods.groupBy(key, "start")
        .agg(*agg_exprs)
        .withColumn("_month", month_start("start"))
    )
    return merge_within_groups(
        merge_within_groups(preaggregated_df, key, "_month"), key
    )


def split_by_month(periods: DataFrame) -> DataFrame:
    """Split periods at month boundaries and add ``month_start``. Periods without a positive duration are dropped."""
    month_offset = F.explode(
        F.sequence(F.lit(0), month_index("end") - month_index("start"))
    )
    month = F.col("month_start")
    return (
        periods.where(F.col("end") > F.col("start"))
        .withColumn("month_start", month_offset)
        .withColumn("month_start", F.add_months(month_start("start"), month))
        .withColumns(
            {
                "start": F.greatest("start", as_timestamp_ntz(month)),
                "end": F.least("end", as_timestamp_ntz(F.add_months(month, 1))),
            }
        )
        .where(F.col("end") > F.col("start"))
    )


def seconds_covered_per_month(periods: DataFrame, key: str) -> DataFrame:
    """Return the ``seconds`` covered by at least one period for each key and ``month_start``."""
    monthly_periods = (
        split_by_month(periods)
        .groupBy(key, "month_start", "start")
        .agg(F.max("end").alias("end"))
    )
    non_overlapping_start = F.greatest("start", _latest_earlier_end(key, "month_start"))
    return (
        monthly_periods.withColumn("start", non_overlapping_start)
        .where(F.col("end") > F.col("start"))
        .groupBy(key, "month_start")
        .agg(F.sum(seconds_between("start", "end")).alias("seconds"))
    )


def _latest_earlier_end(*keys: str) -> Column:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.max("end").over(preceding_window)
