"""Merge-on-read deltas that upsert or delete rows by key without rewriting a dataset's files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.relational import (
    CANDIDATE_COLUMN,
    fits_broadcast,
    flag_candidates,
    null_safe_join_condition,
    union_all,
)

# Marks a delta row as a tombstone, which deletes all earlier rows with the same key.
TOMBSTONE_COLUMN = "_removed"


def as_delta(
    df: DataFrame, keys: Sequence[str], deletes_df: DataFrame | None
) -> DataFrame:
    upserts_df = df.withColumn(TOMBSTONE_COLUMN, F.lit(False))
    if deletes_df is None:
        return upserts_df
    return upserts_df.unionByName(
        deletes_df.select(*keys).withColumn(TOMBSTONE_COLUMN, F.lit(True)),
        allowMissingColumns=True,
    )


def combined(deltas: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge ``deltas`` (oldest first) into one, keeping each key's rows from the latest delta that contains it."""
    if len(deltas) == 1:
        return deltas[0]
    union_df = union_all(
        delta.withColumn("_place", F.lit(index)) for index, delta in enumerate(deltas)
    )
    latest_df = union_df.groupBy(*keys).agg(F.max("_place").alias("_place"))
    return (
        union_df.alias("old")
        .join(
            latest_df.alias("new"),
            null_safe_join_condition([*keys, "_place"]),
            "left_semi",
        )
        .drop("_place")
    )


def applied(
    base_df: DataFrame,
    deltas: Sequence[DataFrame],
    keys: Sequence[str],
    delta_row_count: int | None = None,
) -> DataFrame:
    """Apply ``deltas`` to ``base_df`` while shuffling few of the unchanged rows.

    ``delta_row_count`` is the total number of rows in the deltas, if known.
    """
    delta_keys_df = union_all(delta.select(*keys) for delta in deltas)
    if delta_row_count is not None and fits_broadcast(delta_row_count):
        unchanged_df = base_df.alias("old").join(
            F.broadcast(delta_keys_df.alias("new")),
            null_safe_join_condition(keys),
            "left_anti",
        )
    else:
        flagged_df = flag_candidates(
            base_df, delta_keys_df, keys, CANDIDATE_COLUMN
        ).alias("old")
        join_condition = [
            F.when(F.col(CANDIDATE_COLUMN), F.col(f"old.{key}")).eqNullSafe(
                F.col(f"new.{key}")
            )
            for key in keys
        ]
        false_positives_df = flagged_df.where(F.col(CANDIDATE_COLUMN)).join(
            delta_keys_df.alias("new"), join_condition, "left_anti"
        )
        unchanged_df = (
            flagged_df.where(~F.col(CANDIDATE_COLUMN))
            .unionByName(false_positives_df)
            .drop(CANDIDATE_COLUMN)
        )
    return unchanged_df.unionByName(
        combined(deltas, keys).where(~F.col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)
    )
