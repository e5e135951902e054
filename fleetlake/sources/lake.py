"""Data lake storage: three layers, each with one plain Parquet directory per dataset.

Spark's overwrite mode clears the target before the job starts, so a failed job leaves no readable data.
A layer therefore writes to ``_staging`` and commits by renaming the completed directory. Replaced data
is retained in ``_history`` until it is expired. Each dataset supports only one writer at a time.

Small updates to a large dataset are stored as deltas in its ``_deltas`` subdirectory. ``Layer.read``
merges them on read; plain Parquet readers do not see these updates until the dataset is compacted.
"""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from typing import Any, Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.operators.relational import union_all
from fleetlake.session import PARQUET_OPTIONS, scratch_folder
from fleetlake.sources import deltas
from fleetlake.sources.files import FileSystem
from fleetlake.sources.tables import Tables

METADATA_FILE = "_dataset.json"

# Run ID that marks datasets written entirely by this process.
THIS_RUN = uuid.uuid4().hex

# Maximum number of deltas a reader has to open. Beyond that they are merged into one delta, or compacted into the
# base data if they have reached this fraction of its row count.
MOST_DELTAS = 8
COMPACTION_RATIO = 0.1

# The directory name Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class DatasetMetadata:
    """Metadata of the latest write, stored in the dataset's directory and committed together with the data.

    ``version`` identifies the last full write. ``deltas`` lists the IDs of the deltas to apply, matched on ``keys``.
    """

    schema: StructType
    rows_written: int
    partition_by: str | None
    labels: Mapping[str, Any]
    version: str | None = None
    written_by: str | None = None
    keys: Sequence[str] = ()
    deltas: Sequence[int] = ()

    def to_json(self) -> dict[str, Any]:
        return {
            **vars(self),
            "schema": self.schema.jsonValue(),
            "labels": dict(self.labels),
        }

    @classmethod
    def from_json(cls, content: Mapping[str, Any]) -> Self:
        return cls(**{**content, "schema": StructType.fromJson(content["schema"])})


class IncompletePartitionSwap(RuntimeError):
    """Raised when a write has committed only some partitions. The writing job, or its next run, commits the rest."""


class Layer:
    """A directory of datasets that can be safely overwritten, in full or by partition."""

    def __init__(self, spark: SparkSession, name: str, root: str):
        self.spark = spark
        self.name = name
        self.root = str(root).rstrip("/")
        self.files = FileSystem(spark, self.root)

    def path(self, dataset: str) -> str:
        if not dataset or dataset.startswith(("_", ".")) or "/" in dataset:
            raise ValueError(f"Not a dataset name: {dataset!r}")
        return f"{self.root}/{dataset}"

    def hidden(self, name: str) -> "Layer":
        """Return a hidden sublayer for internal job data."""
        return Layer(self.spark, name, f"{self.root}/_{name}")

    def datasets(self) -> list[str]:
        """Return the names of the existing dataset directories."""
        return self.files.folders(self.root)

    def has(self, dataset: str) -> bool:
        return self.files.exists(self._readable_path(dataset))

    def partitions(self, dataset: str) -> list[str | None]:
        """Return the dataset's partition values as strings, with None for the null partition."""
        values = (
            directory.partition("=")[2]
            for directory in self.files.folders(self.path(dataset))
        )
        return [None if value == NULL_PARTITION else value for value in values]

    def record(self, dataset: str) -> DatasetMetadata | None:
        """Return the metadata of the dataset's latest committed write, or None if there is none."""
        return self._record_in(self._readable_path(dataset))

    def read(self, dataset: str) -> DataFrame:
        """Read the dataset as of its latest committed write."""
        path = self._readable_path(dataset)
        if not self.files.exists(path):
            raise FileNotFoundError(f"The {self.name} layer has no {dataset}")
        return self.read_folder(path)

    def read_growing(self, dataset: str) -> DataFrame:
        """Read a declared dataset without matching on keys. Valid only if its deltas are insert-only."""
        path = self._readable_path(dataset)
        metadata = self.record(dataset)
        insert_dfs = (
            delta.drop(deltas.TOMBSTONE_COLUMN)
            for delta in self._deltas(path, metadata)
        )
        return union_all(
            [self.spark.read.schema(metadata.schema).parquet(path), *insert_dfs]
        )

    def read_folder(self, path: str) -> DataFrame:
        """Read a dataset from a live, staging or history directory."""
        metadata = self._record_in(path)
        if not metadata:
            return self.spark.read.parquet(path)
        base_df = self.spark.read.schema(metadata.schema).parquet(path)
        delta_dfs = self._deltas(path, metadata)
        delta_row_count = sum(
            self._record_in(f"{path}/_deltas/{delta_id}").rows_written
            for delta_id in metadata.deltas
        )
        return (
            deltas.applied(base_df, delta_dfs, metadata.keys, delta_row_count)
            if delta_dfs
            else base_df
        )

    def declare(
        self,
        dataset: str,
        schema: StructType,
        partition_by: str | None = None,
        labels: Mapping[str, Any] | None = None,
    ) -> DatasetMetadata | None:
        """Create an empty dataset if none exists, so it is readable before the first write. Return its metadata."""
        self.recover(dataset)
        if not self.files.exists(self.path(dataset)):
            metadata = DatasetMetadata(
                schema, 0, partition_by, labels or {}, uuid.uuid4().hex, THIS_RUN
            )
            self.files.write_json(
                f"{self.path(dataset)}/{METADATA_FILE}", metadata.to_json()
            )
        return self.record(dataset)

    def overwrite(
        self,
        dataset: str,
        rows: DataFrame,
        partition_by: str | None = None,
        labels: Mapping[str, Any] | None = None,
    ) -> int:
        """Overwrite a dataset and return the number of rows written. ``rows`` may be derived from that dataset."""
        self.recover(dataset)
        staging_dir, row_count = self.stage(dataset, rows, partition_by, labels)
        self.put_in_place(dataset, staging_dir)
        return row_count

    def overwrite_partitions(
        self,
        dataset: str,
        rows: DataFrame,
        partition_by: str,
        also_replace: Iterable[str | None] = (),
        labels: Mapping[str, Any] | None = None,
    ) -> int:
        """Overwrite only the partitions present in ``rows`` and return the number of rows written.

        Partitions in ``also_replace`` (numbers or dates, as strings) are overwritten even if they receive no rows.
        """
        metadata = self.recover(dataset)
        if metadata and metadata.deltas:
            raise ValueError(
                f"{dataset} has deltas; compact it before replacing partitions"
            )
        if not self.files.exists(self.path(dataset)):
            return self.overwrite(dataset, rows, partition_by, labels)
        staging_dir, row_count = self.stage(
            dataset, rows, partition_by, labels, **_get_inherited_metadata(metadata)
        )
        extra_partitions = [
            f"{partition_by}={NULL_PARTITION if value is None else value}"
            for value in also_replace
        ]
        self.put_in_place(
            dataset,
            staging_dir,
            [
                *sorted({*self.files.folders(staging_dir), *extra_partitions}),
                METADATA_FILE,
            ],
        )
        return row_count

    def append(
        self, dataset: str, rows: DataFrame, labels: Mapping[str, Any] | None = None
    ) -> int:
        """Atomically append to a declared dataset with no deltas. ``rows`` must include any partition column."""
        metadata = self.recover(dataset)
        if not metadata or metadata.deltas:
            raise ValueError(
                f"Rows can be appended to {dataset} only once it is declared and has no deltas"
            )
        rows = rows.select(metadata.schema.names)
        staging_dir, row_count = self.stage(
            dataset,
            rows,
            metadata.partition_by,
            labels,
            **_get_inherited_metadata(metadata),
        )
        self.put_in_place(
            dataset,
            staging_dir,
            [*(self.files.data_files(staging_dir) if row_count else ()), METADATA_FILE],
        )
        return row_count

    def amend(
        self,
        dataset: str,
        rows: DataFrame,
        keys: Sequence[str],
        deletes_df: DataFrame | None = None,
        labels: Mapping[str, Any] | None = None,
    ) -> int:
        """Write a delta that upserts ``rows`` on ``keys`` and deletes the stored rows matching ``deletes_df``.

        Key matching is null-safe and the operation is idempotent. Returns the number of rows written, which scales
        with the update rather than the dataset, except when the deltas are merged or compacted.
        """
        metadata = self.recover(dataset)
        live_dir = self.path(dataset)
        if not metadata or (metadata.deltas and list(metadata.keys) != list(keys)):
            raise ValueError(
                f"{dataset} is not declared, or has deltas by other keys than {keys}"
            )
        delta_df = deltas.as_delta(rows.select(metadata.schema.names), keys, deletes_df)
        retained_ids = list(metadata.deltas)
        if len(retained_ids) >= MOST_DELTAS:
            existing_deltas = self._deltas(live_dir, metadata)
            base_df = self.spark.read.schema(metadata.schema).parquet(live_dir)
            delta_df = deltas.combined([*existing_deltas, delta_df], keys)
            retained_ids = []
            if (
                sum(delta.count() for delta in existing_deltas)
                >= COMPACTION_RATIO * base_df.count()
            ):
                sort_columns = (
                    [metadata.partition_by, *keys] if metadata.partition_by else keys
                )
                compacted_df = (
                    deltas.applied(base_df, [delta_df], keys)
                    .repartitionByRange(*sort_columns)
                    .sortWithinPartitions(*sort_columns)
                )
                return self.overwrite(
                    dataset, compacted_df, metadata.partition_by, labels
                )
        delta_id = max(metadata.deltas, default=0) + 1
        layout = {
            "schema": metadata.schema,
            "partition_by": metadata.partition_by,
            "keys": list(keys),
        }
        metadata_overrides = {
            **_get_inherited_metadata(metadata),
            **layout,
            "deltas": [*retained_ids, delta_id],
        }
        staging_dir, row_count = self.stage(
            dataset,
            delta_df.sortWithinPartitions(*keys),
            None,
            labels,
            **metadata_overrides,
        )
        self.files.move(staging_dir, f"{live_dir}/_deltas/{delta_id}")
        return row_count

    def recover(self, dataset: str) -> DatasetMetadata | None:
        """Complete an interrupted commit by replaying its journaled renames. Writers call this before reading."""
        journal = self.files.read_json(self._journal(dataset))
        if journal:
            for source, target in journal["moves"]:
                if self.files.exists(source) and not self.files.exists(target):
                    self.files.move(source, target)
            self.files.move(
                self._journal(dataset),
                f"{self._history(dataset, journal['write_id'])}.json",
            )
        return self._record_in(self.path(dataset))

    def stage(
        self,
        dataset: str,
        rows: DataFrame,
        partition_column: str | None = None,
        labels: Mapping[str, Any] | None = None,
        **metadata_overrides: Any,
    ) -> tuple[str, int]:
        """Write ``rows`` and their metadata, with any overrides, to staging. Return the directory and row count."""
        staging_dir = self.files.own_folder(
            f"{self.root}/_staging/{dataset}-{_utc_timestamp()}-"
        )
        observation = Observation()
        observed_df = rows.observe(observation, F.count("*").alias("rows"))
        observed_df.write.save(
            staging_dir, "parquet", partitionBy=partition_column, **PARQUET_OPTIONS
        )
        metadata = DatasetMetadata(
            rows.schema,
            observation.get["rows"],
            partition_column,
            labels or {},
            uuid.uuid4().hex,
            THIS_RUN,
        )
        self.files.write_json(
            f"{staging_dir}/{METADATA_FILE}",
            replace(metadata, **metadata_overrides).to_json(),
        )
        return staging_dir, metadata.rows_written

    def put_in_place(
        self, dataset: str, staging_dir: str, entries: Sequence[str] | None = None
    ) -> None:
        """Commit a write by swapping ``staging_dir``, or only the given ``entries``, into the dataset's location."""
        live_dir = self.path(dataset)
        history_dir = self.files.own_folder(
            self._history(dataset, f"{_utc_timestamp()}-")
        )
        moves = [
            (source + entry, target + entry)
            for entry in (
                [""] if entries is None else [f"/{entry}" for entry in entries]
            )
            for source, target in ((live_dir, history_dir), (staging_dir, live_dir))
            if self.files.exists(source + entry)
        ]
        if len(moves) == 1:
            self.files.move(*moves[0])
            return
        write_id = history_dir.rpartition("/")[2]
        metadata = self._record_in(live_dir)
        replaced_version = (
            ((metadata and metadata.version) or write_id) if entries is None else None
        )
        self.files.write_json(
            self._journal(dataset),
            {"write_id": write_id, "moves": moves, "replaced": replaced_version},
        )
        self.recover(dataset)
        if entries is not None:
            self.files.remove_own(staging_dir)

    def past_writes(self, dataset: str) -> dict[str, str | None]:
        """Map each write's history directory to the version it replaced (None for partial writes), oldest first."""
        journals = self.files.names(self._history(dataset, ""), ".json")
        history_dirs = [
            self._history(dataset, name.removesuffix(".json")) for name in journals
        ]
        return {
            path: self.files.read_json(f"{path}.json").get("replaced")
            for path in history_dirs
        }

    def unpublished(self, dataset: str) -> list[str]:
        """Return the staging directories of the dataset's failed or in-progress writes."""
        staging_root = f"{self.root}/_staging"
        return [
            f"{staging_root}/{name}"
            for name in self.files.folders(staging_root)
            if name.rsplit("-", 2)[0] == dataset
        ]

    def remove_if_own(self, path: str) -> bool:
        """Delete a history or staging directory if this run created it and all its files. Return True if deleted."""
        metadata = self._record_in(path)
        owns_files = path.startswith(f"{self.root}/_staging/") or (
            metadata and metadata.written_by == THIS_RUN
        )
        return bool(owns_files) and self.files.remove_own(path)

    def _readable_path(self, dataset: str) -> str:
        live_dir = self.path(dataset)
        journal = self.files.read_json(self._journal(dataset))
        if journal is None:
            return live_dir
        backup_dir = dict(journal["moves"]).get(live_dir)
        if backup_dir is None:
            raise IncompletePartitionSwap(
                f"Partitions of {live_dir} are being replaced"
            )
        return live_dir if self.files.exists(live_dir) else backup_dir

    def _record_in(self, path: str) -> DatasetMetadata | None:
        if delta_ids := self.files.folders(f"{path}/_deltas"):
            path = f"{path}/_deltas/{max(map(int, delta_ids))}"
        content = self.files.read_json(f"{path}/{METADATA_FILE}")
        return DatasetMetadata.from_json(content) if content else None

    def _deltas(self, path: str, metadata: DatasetMetadata) -> list[DataFrame]:
        schema = StructType(list(metadata.schema)).add(
            deltas.TOMBSTONE_COLUMN, "boolean"
        )
        return [
            self.spark.read.schema(schema).parquet(f"{path}/_deltas/{delta_id}")
            for delta_id in metadata.deltas
        ]

    def _history(self, dataset: str, write_id: str) -> str:
        return f"{self.root}/_history/{dataset}/{write_id}"

    def _journal(self, dataset: str) -> str:
        return f"{self.root}/_staging/{dataset}.swap.json"


def _utc_timestamp() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"


def _get_inherited_metadata(metadata: DatasetMetadata | None) -> dict[str, Any]:
    """Return the metadata fields that a partial write inherits from the previous write."""
    written_by_this_run = metadata and metadata.written_by == THIS_RUN
    return {
        "version": metadata and metadata.version,
        "written_by": THIS_RUN if written_by_this_run else None,
    }


@dataclass(frozen=True)
class StoredTables:
    """Reads a layer's datasets without their partition column, falling back to ``otherwise`` for missing ones."""

    layer: Layer
    otherwise: Tables | None = None

    def read(self, name: str) -> DataFrame:
        if self.otherwise and not self.layer.has(name):
            return self.otherwise.read(name)
        df = self.layer.read(name)
        metadata = self.layer.record(name)
        return (
            df.drop(metadata.partition_by) if metadata and metadata.partition_by else df
        )


@dataclass(frozen=True)
class Lake:
    """The three lake layers: raw data (ingestion), cleaned tables (organization) and analytics datasets (query)."""

    ingestion: Layer
    organization: Layer
    query: Layer

    @classmethod
    def in_folders(
        cls, spark: SparkSession, ingestion: str, organization: str, query: str
    ) -> Self:
        return cls(
            Layer(spark, "ingestion", ingestion),
            Layer(spark, "organization", organization),
            Layer(spark, "query", query),
        )

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Self:
        """Return a lake with its layers under ``root``, which defaults to a new path in the checkpoint directory."""
        root = root or scratch_folder(spark, "lake")
        return cls.in_folders(
            spark, f"{root}/ingestion", f"{root}/organization", f"{root}/query"
        )

    @property
    def layers(self) -> tuple[Layer, Layer, Layer]:
        return self.ingestion, self.organization, self.query
