"""Incremental ingestion of the rows recorded since the last load."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fleetlake.operators.relational import filter_by_keys
from fleetlake.schema import ORDERS
from fleetlake.sources.lake import Layer

LOAD_RUN_COLUMN = "load_run"


@dataclass(frozen=True)
class LoadResult:
    """The run number, row count and high-water mark (latest record timestamp, as a string) of a non-empty load."""

    run: int
    row_count: int
    high_water_mark: str


@dataclass(frozen=True)
class IncrementalTable:
    """An ingested table that grows by one partition per run. The source must record rows in time order.

    Each run writes its rows and then commits a checkpoint. If it fails in between, the next run resumes from
    the same high-water mark and overwrites the uncommitted partition, so no rows are lost or duplicated.
    """

    layer: Layer
    name: str = ORDERS
    recorded_at: str = "dt_registro"

    def load(
        self, source: DataFrame, run_number: int | None = None
    ) -> LoadResult | None:
        """Append new source rows under ``run_number`` (default: the next run). No-op if there are no new rows."""
        result = self.write_new_rows(source, run_number)
        if result:
            self.note_progress(result)
        return result

    def last_load(self) -> LoadResult | None:
        runs = [int(run) for run in self.layer.files.folders(self._progress)]
        return (
            LoadResult(
                **self.layer.files.read_json(f"{self._progress}/{max(runs)}/load.json")
            )
            if runs
            else None
        )

    def write_new_rows(
        self, source: DataFrame, run_number: int | None = None
    ) -> LoadResult | None:
        """Write new rows without committing a checkpoint. The high-water mark filter is pushed down to the source."""
        self.layer.recover(self.name)
        last_load = self.last_load()
        last_run = last_load.run if last_load else 0
        run_number = last_run + 1 if run_number is None else run_number
        if run_number <= last_run:
            return None
        if last_load:
            high_water_mark = F.lit(last_load.high_water_mark).cast(
                source.schema[self.recorded_at].dataType
            )
            source = source.where(F.col(self.recorded_at) > high_water_mark)
            if source.isEmpty():
                return None

        observation = Observation()
        df = source.withColumn(LOAD_RUN_COLUMN, F.lit(run_number))
        df = df.observe(
            observation, F.max(self.recorded_at).cast("string").alias("latest")
        )
        if last_load:
            uncommitted = [
                partition
                for partition in self.layer.partitions(self.name)
                if int(partition) > last_run
            ]
            row_count = self.layer.overwrite_partitions(
                self.name, df, LOAD_RUN_COLUMN, also_replace=uncommitted
            )
        else:
            row_count = self.layer.overwrite(self.name, df, LOAD_RUN_COLUMN)
        return (
            LoadResult(run_number, row_count, observation.get["latest"])
            if row_count
            else None
        )

    def note_progress(self, result: LoadResult) -> None:
        """Commit the checkpoint for a load written by ``write_new_rows``."""
        self.layer.files.write_json(
            f"{self._progress}/{result.run}/load.json", vars(result)
        )

    @property
    def _progress(self) -> str:
        # Stored in the dataset directory so that a full refresh of the table also resets its checkpoints.
        return f"{self.layer.path(self.name)}/_progress"


def load_new_rows(
    layer: Layer, name: str, source: DataFrame, keys: Sequence[str]
) -> int:
    """Append rows whose ``keys`` are not yet ingested as a new partition, for tables without a reliable timestamp."""
    metadata = layer.recover(name)
    if not (metadata and metadata.partition_by == LOAD_RUN_COLUMN):
        return layer.overwrite(
            name, source.withColumn(LOAD_RUN_COLUMN, F.lit(1)), LOAD_RUN_COLUMN
        )
    run_number = max(map(int, layer.partitions(name)), default=0) + 1
    new_df = filter_by_keys(source, layer.read(name), *keys, known=False)
    return layer.overwrite_partitions(
        name, new_df.withColumn(LOAD_RUN_COLUMN, F.lit(run_number)), LOAD_RUN_COLUMN
    )
