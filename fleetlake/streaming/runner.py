"""Helpers for reading landing directories as streams and writing to the lake with exactly-once semantics."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetlake.schema import STREAM_SCHEMAS
from fleetlake.session import session_settings, staged_briefly
from fleetlake.sources.lake import Layer
from fleetlake.sources.partitioned import KeyedDataset

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint only each batch's state changes instead of a full snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The key count is only used in progress metrics and costs an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BATCH_LABEL = "last_batch"
BATCH_COLUMN = "batch"


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming query.

    Without a trigger ``interval`` such as ``"1 minute"``, the query processes all available data and stops, then
    resumes from its checkpoint on the next run. ``state_partitions`` is fixed at the first start and defaults to
    the number of shuffle partitions.
    """

    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None


def read_landing_stream(
    spark: SparkSession, landing_dir: str, table: str, options: StreamOptions
) -> DataFrame:
    """Stream the raw rows of ``table`` from Parquet files in ``landing_dir`` and its subdirectories."""
    return spark.readStream.schema(STREAM_SCHEMAS[table]).load(
        landing_dir,
        "parquet",
        maxFilesPerTrigger=options.files_per_batch,
        recursiveFileLookup=True,
    )


def first_arrivals(stream: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream by key over its entire lifetime. Only the keys are kept in state.

    Unlike the batch version, streaming ``dropDuplicates`` shuffles every duplicate of a key to the same task. To limit
    skew, each Arrow batch is deduplicated first, which reduces a hot key's rows by up to 10,000x before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "place", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(
                list(keys), use_threads=False
            ).aggregate([("place", "min")])
            yield batch.take(first_indices["place_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def has_batch(layer: Layer, dataset: str, batch_id: int) -> bool:
    """Whether a declared dataset already holds the effect of this batch."""
    return layer.recover(dataset).labels.get(BATCH_LABEL, -1) >= batch_id


def merge_batch_once(
    target: KeyedDataset,
    increments: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Idempotently merge a batch into the stored totals. The batch ID is committed atomically with the data."""
    if not has_batch(target.layer, target.name, batch_id):
        target.rewrite(
            increments,
            lambda stored: aggregate(
                stored.unionByName(increments, allowMissingColumns=True)
            ),
            {BATCH_LABEL: batch_id},
        )


def store_batch(layer: Layer, dataset: str, batch_id: int, df: DataFrame) -> None:
    """Write ``df`` to the dataset's partition for ``batch_id``. A retried batch overwrites its own partition."""
    batch_df = df.withColumn(BATCH_COLUMN, F.lit(batch_id))
    layer.overwrite_partitions(
        dataset, batch_df, BATCH_COLUMN, labels={BATCH_LABEL: batch_id}
    )


def maintain_running_totals(
    stream: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    target: KeyedDataset,
    options: StreamOptions,
    compute_increments: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Merge each micro-batch, or its ``compute_increments`` result, into ``target``. ``aggregate`` sums by key."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize even a retried batch, because the state store is only updated when the batch is evaluated.
        with staged_briefly(batch_df, target.layer.spark) as rows:
            if has_batch(target.layer, target.name, batch_id):
                return
            if compute_increments is None:
                merge_batch_once(target, rows, aggregate, batch_id)
            else:
                with staged_briefly(
                    compute_increments(rows), target.layer.spark
                ) as increments:
                    merge_batch_once(target, increments, aggregate, batch_id)

    return start(
        stream.writeStream.foreachBatch(process_batch),
        target.layer,
        target.name,
        options,
    )


def start(
    writer: DataStreamWriter, layer: Layer, dataset: str, options: StreamOptions
) -> StreamingQuery:
    """Start the streaming query that writes ``dataset``, or resume it from its checkpoint in the same layer."""
    checkpoint_dir = f"{layer.root}/_checkpoints/{dataset}"
    metadata = layer.record(dataset)
    if layer.files.exists(f"{layer.path(dataset)}/_spark_metadata"):
        raise FileExistsError(
            f"{dataset} has the file log of another sink, which would hide new rows; compact it"
        )
    if (
        metadata
        and BATCH_LABEL in metadata.labels
        and not layer.files.exists(checkpoint_dir)
    ):
        raise FileNotFoundError(
            f"{dataset} has rows but {checkpoint_dir} is gone; starting afresh would skip or double some"
        )

    settings = dict(STATE_SETTINGS)
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    # A query copies the session's settings when it starts.
    with session_settings(layer.spark, settings):
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint_dir)
            .start()
        )
