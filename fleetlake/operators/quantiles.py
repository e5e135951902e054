"""Exact quantiles of groups of any size."""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.ordered import OrderedGroups, sum_before
from fleetlake.operators.relational import lookup
from fleetlake.session import materialize


def exact_quantiles(
    df: DataFrame, key: str, value_col: str, fractions: Mapping[str, Fraction]
) -> DataFrame:
    """Return nearest-rank quantiles (rank ceil(q * n) of n values), with one row per key and one column per fraction q.

    Keys and values must not be null. Rows are first aggregated into a histogram, whose cumulative count is computed
    with a skew-tolerant window.
    """
    value_counts = materialize(
        df.groupBy(key, value_col).agg(F.count("*").alias("_count"))
    )
    histogram = OrderedGroups.of(value_counts, [key], [value_col])
    group_sizes = value_counts.groupBy(key).agg(F.sum("_count").alias("_size"))
    cumulative_counts = lookup(
        histogram.with_measures(_below=sum_before("_count")).rows, group_sizes, key
    )

    def quantile(fraction: Fraction) -> Column:
        reaches_rank = (
            F.col("_below") + F.col("_count")
        ) * fraction.denominator >= F.col("_size") * fraction.numerator
        return F.min(F.when(reaches_rank, F.col(value_col)))

    return cumulative_counts.groupBy(key).agg(
        *(quantile(fraction).alias(name) for name, fraction in fractions.items())
    )
