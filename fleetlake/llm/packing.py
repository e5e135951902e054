"""Training sequence packing under three simultaneous limits, using the dot-product heuristic for vector bin packing.

The heuristic (Panigrahy, Talwar, Uyeda and Wieder, 2011) fills one sequence at a time. Among the segments that still
fit, it picks the one whose demand vector has the largest weighted dot product with the remaining capacity.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.arrays import lengths_to_offsets
from fleetlake.llm.tasks import Columns, map_batches
from fleetlake.llm.tokens import Encoder, encoder_for
from fleetlake.llm.words import iter_chunk_slices

PIECES_SCHEMA = "doc_id long, start long, length long, loss_tokens long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens (those that contribute to the loss) per sequence."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be positive")


def pack_examples(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
) -> DataFrame:
    """Tokenize examples and pack them into sequences, returning one row per segment.

    An example consists of the token ids of the optional ``prompt`` column, which are masked from the loss, followed
    by those of ``text`` and then ``eos_id``. It is split only if it cannot fit in an empty sequence. Each segment has
    a ``doc_id``, its ``start`` and ``length`` within the example's ``doc_tokens``, its ``sequence_id`` and ``offset``
    in that sequence, and its ``ids`` as little-endian 32-bit integers, of which the last ``loss_tokens`` contribute
    to the loss.

    No shuffle is needed: examples are packed within chunks of a few megabytes in each partition. Sequence ids are
    unique but not consecutive. A null prompt or text is treated as empty. Every row is packed, even if its id is null
    or duplicated; ties go to the lower id. Other columns are ignored.
    """
    tokenizer_definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        next_sequence_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            for text_slice in iter_chunk_slices(batch["text"]):
                for prompt_slice in iter_chunk_slices(batch["prompt"][text_slice]):
                    segments = _pack_chunk(
                        batch[text_slice][prompt_slice],
                        encoder_for(tokenizer_definition),
                        eos_id,
                        limits,
                    )
                    segments["sequence_id"] += next_sequence_id
                    next_sequence_id = segments["sequence_id"].max() + 1
                    yield segments

    examples = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.lit(None) if prompt is None else F.col(prompt))
        .cast("string")
        .alias("prompt"),
        F.col("text").cast("string").alias("text"),
    )
    # Sort within partitions so that a retried task builds the same sequences.
    return map_batches(
        examples.sortWithinPartitions(*examples.columns), pack_partition, PIECES_SCHEMA
    )


def assemble_sequences(segments: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Return one row per sequence, with its ``ids`` padded to ``length`` and its ``segments`` for building masks."""
    segment = F.struct("offset", "length", "loss_tokens", "doc_id").alias("segment")
    sorted_segments = F.sort_array(F.collect_list(F.struct(segment, "ids")))
    sequences = segments.groupBy("sequence_id").agg(sorted_segments.alias("parts"))
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids, 4 * length, F.lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), F.col("parts.segment").alias("segments")
    )


def place(
    lengths: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each segment a sequence id and offset, weighting each limit by the segments' overall demand for it."""
    capacity = np.array(astuple(limits), float)
    demands = np.stack([lengths, np.ones(len(lengths)), loss_tokens])
    normalized_demands = demands / capacity[:, None]
    weighted_demands = (
        normalized_demands * (normalized_demands.mean(axis=1) / capacity)[:, None]
    )
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    pending_lengths = lengths.astype(float)
    sequence_id = 0
    free_capacity = capacity.copy()
    for _ in lengths:
        fits = (pending_lengths <= free_capacity[0]) & (demands[2] <= free_capacity[2])
        if free_capacity[1] < 1 or not fits.any():
            sequence_id = sequence_id + 1
            free_capacity = capacity.copy()
            fits = pending_lengths < np.inf
        best = np.where(fits, free_capacity @ weighted_demands, -1).argmax()
        sequence_ids[best], offsets[best], pending_lengths[best] = (
            sequence_id,
            limits.tokens - free_capacity[0],
            np.inf,
        )
        free_capacity -= demands[:, best]
    return sequence_ids, offsets


def _pack_chunk(
    chunk: pa.RecordBatch, encoder: Encoder, eos_id: int, limits: SequenceLimits
) -> dict:
    prompt_ids, prompt_offsets = encoder.encode(chunk["prompt"])
    text_ids, text_offsets = encoder.encode(chunk["text"])
    prompt_lengths = np.diff(prompt_offsets)
    target_lengths = np.diff(text_offsets) + 1
    target_ids = np.insert(text_ids, text_offsets[1:], eos_id)
    total_lengths = prompt_lengths + target_lengths
    ids = np.insert(
        target_ids,
        np.repeat(lengths_to_offsets(target_lengths)[:-1], prompt_lengths),
        prompt_ids,
    ).astype("<u4", copy=False)

    row_indices, starts, lengths, loss_tokens = np.array(
        list(_split_examples(total_lengths.tolist(), prompt_lengths.tolist(), limits))
    ).T
    sequence_ids, offsets = place(lengths, loss_tokens, limits)
    buffers = [None, pa.py_buffer(4 * lengths_to_offsets(lengths)), pa.py_buffer(ids)]
    return {
        "doc_id": chunk["doc_id"].take(row_indices),
        "start": starts,
        "length": lengths,
        "loss_tokens": loss_tokens,
        "doc_tokens": total_lengths[row_indices],
        "sequence_id": sequence_ids,
        "offset": offsets,
        "ids": pa.Array.from_buffers(pa.large_binary(), len(row_indices), buffers),
    }


def _split_examples(
    total_lengths: list[int], prompt_lengths: list[int], limits: SequenceLimits
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (row index, start, length, loss token count) per segment, each as long as an empty sequence allows."""
    for row_index, (total_length, prompt_length) in enumerate(
        zip(total_lengths, prompt_lengths, strict=True)
    ):
        start = 0
        while start < total_length:
            loss_start = max(start, prompt_length)
            end = min(
                total_length, start + limits.tokens, loss_start + limits.loss_tokens
            )
            yield row_index, start, end - start, max(end - loss_start, 0)
            start = end
