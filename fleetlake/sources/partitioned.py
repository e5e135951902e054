"""Partitioned datasets whose updates rewrite only the affected partitions."""

import math
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.sources.lake import Layer, StoredTables

# A few hundred megabytes of narrow rows. One bucket is the smallest unit rewritten in a hash-bucketed dataset.
ROWS_PER_BUCKET = 20_000_000


@dataclass(frozen=True)
class Partitioning:
    """A derived numeric or date partition column. It must have low cardinality, such as one value per month."""

    column: str
    expression: Callable[[], Column]
    order: tuple[str, ...] = ()

    def tag(self, rows: DataFrame) -> DataFrame:
        """Add the partition column."""
        return rows.withColumn(self.column, self.expression())

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Add the partition column and rebalance on it to avoid small files and split large partitions across tasks."""
        rebalanced_df = self.tag(rows).hint("rebalance", F.col(self.column))
        return (
            rebalanced_df.sortWithinPartitions(self.column, *self.order)
            if self.order
            else rebalanced_df
        )


@dataclass(frozen=True)
class KeyedDataset:
    """A dataset that is updated by key. All versions of a key must map to the same partition."""

    layer: Layer
    name: str
    keys: tuple[str, ...]
    partitioning: Partitioning

    @classmethod
    def in_buckets(
        cls,
        layer: Layer,
        name: str,
        keys: tuple[str, ...],
        expected_rows: int = 0,
        fewest: int = 1,
    ) -> Self:
        """Return a dataset that is hash-partitioned on ``keys`` into evenly sized buckets.

        An already bucketed dataset keeps its bucket count. Otherwise the count is derived from ``expected_rows``,
        with a minimum of ``fewest``.
        """
        partition_dirs = layer.files.folders(layer.path(name))
        bucket_match = (
            re.match(r"bucket_of_(\d+)=", partition_dirs[0]) if partition_dirs else None
        )
        num_buckets = (
            int(bucket_match[1])
            if bucket_match
            else max(fewest, math.ceil(expected_rows / ROWS_PER_BUCKET))
        )
        partitioning = Partitioning(
            f"bucket_of_{num_buckets}",
            lambda: F.pmod(F.xxhash64(*keys), F.lit(num_buckets)),
        )
        return cls(layer, name, keys, partitioning)

    def read(self) -> DataFrame:
        """Read the dataset without its partition column."""
        return StoredTables(self.layer).read(self.name)

    def declare(self, template_df: DataFrame) -> None:
        """Create an empty dataset with the schema of ``template_df`` if it does not exist."""
        self.layer.declare(
            self.name,
            self.partitioning.tag(template_df).schema,
            self.partitioning.column,
        )

    def overwrite(
        self, rows: DataFrame, labels: Mapping[str, Any] | None = None
    ) -> int:
        """Overwrite the entire dataset."""
        return self.layer.overwrite(
            self.name, self.partitioning.arrange(rows), self.partitioning.column, labels
        )

    def upsert(
        self, rows: DataFrame, replacing: DataFrame | None = None
    ) -> list[str | None]:
        """Replace the stored rows whose key is in ``replacing`` with ``rows``, and return the rewritten partitions.

        ``replacing`` defaults to ``rows`` and must include all of their keys; any additional keys are deleted.
        It is evaluated twice, so checkpoint it first. Key matching is null-safe and the operation is idempotent.
        """
        replacing = rows if replacing is None else replacing
        join_condition = [
            F.col(f"stored.{key}").eqNullSafe(F.col(f"replaced.{key}"))
            for key in self.keys
        ]

        def apply_upsert(existing_df: DataFrame) -> DataFrame:
            unchanged_df = existing_df.alias("stored").join(
                replacing.alias("replaced"), join_condition, "left_anti"
            )
            return unchanged_df.unionByName(rows, allowMissingColumns=True)

        return self.rewrite(replacing, apply_upsert)

    def rewrite(
        self,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        labels: Mapping[str, Any] | None = None,
    ) -> list[str | None]:
        """Apply ``transform`` to the partitions that ``affected_df`` maps to, and return their values as strings.

        A dataset stored in a different layout, e.g. after a full refresh, gets a one-time full rewrite.
        """
        partition_column = self.partitioning.column
        partition_value = F.col(partition_column).cast("string")
        affected_partitions = [
            value
            for (value,) in self.partitioning.tag(affected_df)
            .select(partition_value)
            .distinct()
            .collect()
        ]
        if not affected_partitions:
            return affected_partitions

        metadata = self.layer.recover(self.name)
        existing_df = self.layer.read(self.name)
        existing_partition_by = metadata.partition_by if metadata else None
        if existing_partition_by == partition_column and not metadata.deltas:
            is_affected = partition_value.isin(affected_partitions) | (
                partition_value.isNull() & F.lit(None in affected_partitions)
            )
            updated_df = self.partitioning.arrange(
                transform(existing_df.where(is_affected).drop(partition_column))
            )
            self.layer.overwrite_partitions(
                self.name, updated_df, partition_column, affected_partitions, labels
            )
        else:
            self.overwrite(
                transform(
                    existing_df.drop(existing_partition_by)
                    if existing_partition_by
                    else existing_df
                ),
                labels,
            )
        return affected_partitions
