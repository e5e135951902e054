"""NumPy utilities for ragged arrays: variable-length segments stored contiguously and delimited by ``offsets``."""

import numpy as np
import zstandard


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment. Empty segments sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(
        len(non_empty), np.float64 if values.dtype.kind == "f" else np.int64
    )
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_length_encode(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and their counts."""
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    starts = np.flatnonzero(is_first)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def find_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    positions = np.searchsorted(sorted_values, targets).clip(max=len(sorted_values) - 1)
    return np.where(sorted_values[positions] == targets, positions, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def gaps(sorted_values: np.ndarray) -> np.ndarray:
    """Delta-encode a sorted array so that it compresses better. Decode with ``cumsum``."""
    return np.diff(sorted_values, prepend=0)


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Compress integer arrays for a shuffle, splitting them into byte planes and dropping leading all-zero planes."""
    unsigned = [np.ascontiguousarray(array, "<i8").view("<u8") for array in arrays]
    widths = [(int(array.max(initial=0)).bit_length() + 7) // 8 for array in unsigned]
    header = np.array([len(arrays), *map(len, unsigned), *widths], "<u4")
    planes = (
        array.view(np.uint8).reshape(-1, 8)[:, :width].T
        for array, width in zip(unsigned, widths, strict=True)
    )
    return zstandard.compress(b"".join(part.tobytes() for part in (header, *planes)), 1)


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    """Decompress the output of ``pack_arrays`` into 64-bit integer arrays."""
    data = np.frombuffer(zstandard.decompress(packed), np.uint8)
    position = 4 + 8 * int(data[:4].view("<u4")[0])
    arrays = []
    for length, width in data[4:position].view("<u4").reshape(2, -1).T.tolist():
        values = np.zeros((length, 8), np.uint8)
        for byte_index in range(width):
            values[:, byte_index] = data[position : position + length]
            position += length
        arrays.append(values.view("<i8").ravel())
    return arrays
