"""Scatter-gather lookup of every n-gram in a corpus, without shuffling one row per occurrence.

Keys are hashes, partitioned into buckets. Each chunk of documents sends each bucket one request row with its distinct
keys and receives one response row with their values, in the same order. A hot key therefore adds only one entry per
chunk to its bucket, and both buckets and chunks stay the same size as the corpus grows.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.tasks import (
    Columns,
    ddl_to_arrow_schema,
    select_id_and_text,
    map_batches,
    release_memory,
    iter_text_chunks,
)

type Cells = Mapping[str, pa.Array]

# Bytes of text per chunk. The corpus also gets one bucket per this many bytes.
BYTES_PER_GROUP = 8 << 20


def estimate_bucket_count(docs_df: DataFrame) -> int:
    """Estimate the number of n-gram buckets needed from the documents' total text size."""
    return (
        1
        + (
            select_id_and_text(docs_df).agg(F.sum(F.octet_length("text"))).first()[0]
            or 0
        )
        // BYTES_PER_GROUP
    )


def encode_cells(values: np.ndarray, offsets: np.ndarray, width: int) -> pa.Array:
    """Encode each segment of non-negative integers as a binary cell, keeping the low ``width`` bytes of each value."""
    data = (
        np.ascontiguousarray(values, "<i8")
        .view(_low_bytes_dtype(width))["low"]
        .tobytes()
    )
    buffers = [None, pa.py_buffer(offsets.astype(np.int64) * width), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def decode_cells(cells: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``encode_cells`` into its values and offsets."""
    combined = pa.concat_arrays(
        [pa.array([b""], pa.large_binary()), *cells.cast(pa.large_binary()).chunks]
    )
    offsets = (
        np.frombuffer(combined.buffers()[1], np.int64, len(combined) + 1)[1:] // width
    )
    values = np.zeros(offsets[-1], "<i8")
    values.view(_low_bytes_dtype(width))["low"] = np.frombuffer(
        combined.buffers()[2], f"V{width}", len(values)
    )
    return values, offsets


def scatter(
    docs_df: DataFrame,
    request_fn: Callable[[pa.Array], tuple[Cells, bytes | None]],
    fields: Sequence[str],
) -> DataFrame:
    """Build the request rows for each chunk of documents, partitioned by ``target``.

    ``request_fn`` maps a chunk's texts to one cell per bucket for each field, plus optional state for ``gather``.
    Non-negative targets are bucket IDs. Chunk state is stored in ``notes`` and routed to the chunk's own negative ID.
    """
    chunk_bytes = BYTES_PER_GROUP

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk_index, chunk in enumerate(iter_text_chunks(batches, chunk_bytes)):
            chunk_id = ~(TaskContext.get().partitionId() << 32 | chunk_index)
            cells, state = request_fn(chunk["text"])
            bucket_ids = np.flatnonzero(
                sum(pc.binary_length(column).to_numpy() for column in cells.values())
            )
            null_columns = dict.fromkeys(
                ("doc_ids", "notes"), pa.nulls(len(bucket_ids))
            )
            payload = {
                field: column.take(bucket_ids) for field, column in cells.items()
            }
            yield {
                "target": bucket_ids,
                "sender": np.full(len(bucket_ids), chunk_id),
                **null_columns,
                **payload,
            }
            if state is not None:
                state_columns = {
                    "doc_ids": [chunk["doc_id"].to_pylist()],
                    "notes": [state],
                }
                yield {
                    "target": [chunk_id],
                    "sender": [chunk_id],
                    **state_columns,
                    **dict.fromkeys(fields, [None]),
                }

    # Sort so that a retried task produces the same chunks.
    sorted_df = select_id_and_text(docs_df).sortWithinPartitions("doc_id", "text")
    return map_batches(
        sorted_df,
        emit_requests,
        f"{_message_schema(fields)}, doc_ids array<long>, notes binary",
    ).repartition("target")


def process_bucket_requests(
    requests_df: DataFrame,
    response_fn: Callable[..., Cells],
    fields: Sequence[str],
    lookup_df: DataFrame | None = None,
) -> DataFrame:
    """Build each bucket's responses. ``response_fn`` takes a bucket's request rows and returns a cell for each.

    If ``lookup_df`` is given, ``response_fn`` also receives the lookup rows whose ``target`` is that bucket.
    """
    schema = ddl_to_arrow_schema(_message_schema(fields))

    def process_bucket(requests: pa.Table, *lookups: pa.Table) -> pa.Table:
        if not len(requests) or requests["target"][0].as_py() < 0:
            return schema.empty_table()
        cells = response_fn(requests, *lookups)
        release_memory()
        return pa.table(
            {"target": requests["sender"], "sender": requests["target"], **cells},
            schema=schema,
        )

    buckets = requests_df.groupBy("target")
    if lookup_df is None:
        return buckets.applyInArrow(
            lambda requests: process_bucket(requests), _message_schema(fields)
        )
    cogrouped = buckets.cogroup(lookup_df.groupBy("target"))
    return cogrouped.applyInArrow(
        lambda requests, lookup: process_bucket(requests, lookup),
        _message_schema(fields),
    )


def gather(
    requests_df: DataFrame,
    responses_df: DataFrame,
    finalize_fn: Callable[[bytes, pa.Table], Columns],
    columns: str,
) -> DataFrame:
    """Apply ``finalize_fn`` to each chunk's state and bucket-ordered responses, returning one row per ``doc_id``.

    The state is read from the shuffle output of ``scatter`` to avoid writing it twice.
    """
    schema = ddl_to_arrow_schema(f"doc_id long, {columns}")

    def finalize_chunk(state: pa.Table, responses: pa.Table) -> pa.Table:
        if state["target"][0].as_py() >= 0:
            return schema.empty_table()
        result_columns = finalize_fn(
            state["notes"][0].as_py(), responses.sort_by("sender")
        )
        release_memory()
        return pa.table(
            {"doc_id": state["doc_ids"][0].values, **result_columns}, schema=schema
        )

    return (
        requests_df.groupBy("target")
        .cogroup(responses_df.groupBy("target"))
        .applyInArrow(finalize_chunk, f"doc_id long, {columns}")
    )


def _message_schema(fields: Sequence[str]) -> str:
    return ", ".join(
        ["target long", "sender long", *(f"{field} binary" for field in fields)]
    )


def _low_bytes_dtype(width: int) -> np.dtype:
    return np.dtype({"names": ["low"], "formats": [f"V{width}"], "itemsize": 8})
