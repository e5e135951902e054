"""Vectorized word splitting, encoding and hashing. A word is a run of characters other than ASCII whitespace."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fleetlake.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    sum_segments,
    mix64,
)

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Texts are processed in chunks of about this many bytes and at most this many rows, to bound task memory.
CHUNK_BYTES = 4 << 20
CHUNK_ROWS = 1 << 16

LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class WordSegments:
    """The flattened words of a batch of texts. Text i spans ``offsets[i]`` to ``offsets[i + 1]``."""

    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        return lengths_to_segment_ids(self.counts)


@dataclass(frozen=True)
class EncodedWords(WordSegments):
    """Dictionary-encoded words: ``codes`` indexes into the distinct words in ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray


@dataclass(frozen=True)
class HashedWords(WordSegments):
    """Each word's unsigned 64-bit hash, which is stable across processes, and its byte range in ``data``."""

    hashes: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts into dictionary-encoded words. A null text has no words."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    non_empty = pc.binary_length(parts.values).to_numpy() > 0
    encoded = (
        parts.values if non_empty.all() else parts.values.filter(non_empty)
    ).dictionary_encode()
    counts = sum_segments(non_empty, parts.offsets.to_numpy())
    return EncodedWords(
        lengths_to_offsets(counts),
        encoded.dictionary.cast(pa.string()),
        encoded.indices.to_numpy(),
    )


def hash_words(texts: pa.Array) -> HashedWords:
    """Hash the same words as ``split_words`` without building strings, at a third of the cost of hashing its output."""
    padded = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), " " * 8, ""
    )
    text_offsets = np.frombuffer(padded.buffers()[1], np.int32, len(padded) + 1)
    data = np.frombuffer(padded.buffers()[2], np.uint8, text_offsets[-1])
    boundaries = np.flatnonzero(
        np.diff((data == ord(" ")) | (data - ord("\t") < 5), prepend=True)
    )
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]

    # Hashing is vectorized over all words, in 8-byte blocks. The few words over 64 bytes are hashed individually.
    blocks = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
    hashes = mix64(
        blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    pending = np.flatnonzero(lengths > 8)
    for pos in range(8, 64, 8):
        remaining = lengths[pending] - pos
        hashes[pending] = mix64(hashes[pending]) + (
            blocks[starts[pending] + pos] & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return HashedWords(
        np.searchsorted(starts, text_offsets), mix64(hashes), data, starts, lengths
    )


def hash_shingles(words: HashedWords, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every ``width``-word shingle and per-text offsets. A shorter non-empty text is one shingle."""
    counts = words.counts
    num_shingles = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    padding = np.maximum(width - counts, 0)
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], padding), 0)
    hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for i, multiplier in enumerate(mix64(np.arange(1, width + 1)) | 1):
        hashes += padded[i : i + len(hashes)] * multiplier
    return mix64(
        hashes[concat_ranges(lengths_to_offsets(counts + padding)[:-1], num_shingles)]
    ), lengths_to_offsets(num_shingles)


def iter_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of whole texts. A slice exceeds ``max_bytes`` only if it is a single oversized text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        max_end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = min(max(max_end, start + 1), start + CHUNK_ROWS)
        yield slice(start, end)
        start = end
