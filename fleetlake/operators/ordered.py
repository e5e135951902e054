"""Skew-tolerant running sums, lag and lead over ordered groups of any size.

A standard window sorts an entire group in one task, which works for most groups. Skewed groups, detected by
sampling, are range-partitioned into evenly sized slices. Their window functions run within each slice, and values
are carried across slice boundaries using a summary with one row per group and slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetlake.operators.relational import union_all
from fleetlake.session import materialize

SLICE_COLUMN = "_slice"

# A group is considered skewed if it would fill about half a shuffle partition and has more rows than this.
SMALL_GROUP_ROWS = 10_000

# Expected number of rows sampled from a group at the skew threshold.
SAMPLED_ROWS = 20


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed in two stages: within slices and across slices."""

    value: Column | str
    summarize: Callable[[Column | str, Column], Column]
    over: Callable[[Column | str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column | str) -> WindowMeasure:
    """Build a running sum of ``value`` over the group's preceding rows; 0 for the first row."""
    return WindowMeasure(
        value,
        summarize=lambda col, _: F.sum(col),
        over=lambda col, window: F.sum(col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine=lambda local_sum, carryover: F.coalesce(local_sum, F.lit(0))
        + F.coalesce(carryover, F.lit(0)),
    )


def previous_row(*columns: str) -> WindowMeasure:
    """Build a lag measure: a struct of ``columns`` from the group's previous row, or null for the first row."""
    return WindowMeasure(
        F.struct(*columns),
        F.max_by,
        lambda rows, window: F.lag(rows).over(window),
        F.coalesce,
    )


def next_row(*columns: str) -> WindowMeasure:
    """Build a lead measure: a struct of ``columns`` from the group's next row, or null for the last row."""
    return WindowMeasure(
        F.struct(*columns),
        F.min_by,
        lambda rows, window: F.lead(rows).over(window),
        F.coalesce,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` (or in one global group), each sorted ascending by a unique ``order``.

    ``whole`` holds the groups that fit in one task and ``sliced`` the range-partitioned ones; either may be None.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    whole: DataFrame | None
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        like: DataFrame | None = None,
    ) -> Self:
        """Range-partition the skewed groups of ``rows`` into slices.

        Skew is detected on ``like``, a cheaper DataFrame with a similar key distribution, if given. Otherwise
        ``rows`` is used and should be cheap to rescan. This affects only load balancing, never the result.
        """
        non_skewed_df, skewed_df = None, rows
        if keys:
            skewed_keys = _find_skewed_keys(rows if like is None else like, keys)
            if skewed_keys is None:
                return cls(tuple(keys), tuple(order), rows, None)
            non_skewed_df, skewed_df = (
                rows.join(F.broadcast(skewed_keys), list(keys), how)
                for how in ("left_anti", "left_semi")
            )
        # Spark picks range boundaries by sampling, so materialize to give every later read the same slices.
        sliced = materialize(
            skewed_df.repartitionByRange(*keys, *order).withColumn(
                SLICE_COLUMN, F.spark_partition_id()
            )
        )
        return cls(tuple(keys), tuple(order), non_skewed_df, sliced)

    @property
    def rows(self) -> DataFrame:
        return union_all(
            df.drop(SLICE_COLUMN) for df in (self.whole, self.sliced) if df is not None
        )

    def where(self, condition: Column) -> Self:
        """Filter rows by ``condition``; subsequent measures use only the matching rows."""
        whole, sliced = (
            None if df is None else df.where(condition)
            for df in (self.whole, self.sliced)
        )
        return replace(self, whole=whole, sliced=sliced)

    def with_measures(self, **measures: WindowMeasure) -> Self:
        """Add one column per measure."""

        def build_columns(
            window: WindowSpec, get_carryover: Callable[[str], Column]
        ) -> dict[str, Column]:
            return {
                name: measure.combine(
                    measure.over(measure.value, window.orderBy(*self.order)),
                    get_carryover(name),
                )
                for name, measure in measures.items()
            }

        whole, sliced = self.whole, self.sliced
        if whole is not None:
            whole = whole.withColumns(
                build_columns(Window.partitionBy(*self.keys), lambda _: F.lit(None))
            )
        if sliced is not None:
            sliced = (
                sliced.join(
                    F.broadcast(self._carried(measures)), [*self.keys, SLICE_COLUMN]
                )
                .withColumns(
                    build_columns(
                        Window.partitionBy(*self.keys, SLICE_COLUMN),
                        F.col("_carried").getField,
                    )
                )
                .drop("_carried")
            )
        return replace(self, whole=whole, sliced=sliced)

    def _carried(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        """Compute each measure's carryover from other slices: at most one row per slice plus one per skewed group."""
        sort_key = F.struct(*self.order)
        summaries = self.sliced.groupBy(*self.keys, SLICE_COLUMN).agg(
            *(
                measure.summarize(measure.value, sort_key).alias(name)
                for name, measure in measures.items()
            )
        )
        cross_slice_window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        carryover = F.struct(
            *(
                measure.over(name, cross_slice_window).alias(name)
                for name, measure in measures.items()
            )
        )
        return summaries.select(*self.keys, SLICE_COLUMN, carryover.alias("_carried"))


def _find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the skewed keys found by sampling (at most about twice the shuffle partition count), or None."""
    row_count = rows.count()
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skew_threshold = max(
        row_count / (2 * num_partitions), SMALL_GROUP_ROWS, SAMPLED_ROWS
    )
    if row_count <= skew_threshold:
        return None
    sample = rows.select(*keys).sample(SAMPLED_ROWS / skew_threshold, seed=0)
    skewed_keys = (
        sample.groupBy(*keys)
        .count()
        .where(F.col("count") >= SAMPLED_ROWS)
        .select(*keys)
        .toArrow()
    )
    return (
        rows.sparkSession.createDataFrame(skewed_keys, sample.schema)
        if len(skewed_keys)
        else None
    )
