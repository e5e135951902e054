"""Small-file compaction that range-partitions a dataset by a sort column."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.sources.lake import Layer

COMPACTED_LABEL = "compacted"


def compact(layer: Layer, dataset: str, sort_col: str, rows_per_file: int) -> bool:
    """Compact a dataset, including its deltas, and return whether it was rewritten.

    The rewrite is skipped if nothing was written since the last compaction with the same settings. Rows with the
    same ``sort_col`` value share a file, and partition folders are preserved. Readers see the old files until the
    new ones are complete.
    """
    if rows_per_file < 1:
        raise ValueError("rows_per_file must be positive")
    metadata = layer.recover(dataset)
    df = layer.read(dataset)
    settings = [sort_col, rows_per_file]
    labels, partition_by = (
        (metadata.labels, metadata.partition_by) if metadata else ({}, None)
    )
    if labels.get(COMPACTED_LABEL) == settings:
        return False
    cols = [partition_by, sort_col] if partition_by else [sort_col]
    repartitioned_df = df.repartitionByRange(
        max(1, math.ceil(df.count() / rows_per_file)), *cols
    )
    layer.overwrite(
        dataset,
        repartitioned_df.sortWithinPartitions(*cols),
        partition_by,
        {**labels, COMPACTED_LABEL: settings},
    )
    return True


def get_file_ranges(df: DataFrame, sort_col: str) -> DataFrame:
    """Return each source file's row count, min and max of ``sort_col``, and whether its range overlaps another's."""
    file_stats = df.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count("*").alias("row_count"),
        F.min(sort_col).alias("least"),
        F.max(sort_col).alias("greatest"),
    )
    window = Window.orderBy("least", "file")
    preceding_max = F.max("greatest").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = (preceding_max >= F.col("least")) | (
        F.lead("least").over(window) <= F.col("greatest")
    )
    return file_stats.withColumn("overlaps", F.coalesce(overlaps, F.lit(False)))
