"""Index-level and answer-level skipping for set-similarity joins (Wang, Qin, Lin, Zhang and Chang, VLDB 2017)."""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from fleetlake.llm.arrays import (
    find_sorted,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_length_encode,
)


class ShingleSet(NamedTuple):
    """Sorted ``shingles`` and their ``prefix`` keys. In rarest-first order, ``unshared`` shingles precede the prefix."""

    shingles: np.ndarray
    unshared: int
    prefix: np.ndarray


def ceil_fraction(count: np.ndarray | int, fraction: Fraction) -> np.ndarray | int:
    """Return ``ceil(count * fraction)`` using exact integer arithmetic."""
    return -(-count * fraction.numerator // fraction.denominator)


class BlockIndex:
    """An inverted index of prefix keys. Each posting list has one block per set size, sorted by key position.

    The overlap of two sets is bounded by the shorter of their suffixes from the first common key. This lets a probe
    skip blocks that fail the size filter and stop scanning a block at the first entry that fails the position filter.
    """

    def __init__(self, sets: Sequence[ShingleSet], threshold: Fraction):
        self.threshold = threshold
        self.overlap_share = threshold / (1 + threshold)
        self.count = len(sets)
        prefix_lengths = np.array([len(s.prefix) for s in sets])
        set_ids = lengths_to_segment_ids(prefix_lengths)
        keys = np.concatenate([s.prefix for s in sets])
        sizes = np.array([len(s.shingles) for s in sets])[set_ids]
        positions = concat_ranges(np.array([s.unshared for s in sets]), prefix_lengths)
        order = np.lexsort((positions, sizes, keys))
        self.span = int(sizes.max()) + 1
        self.keys, list_lengths = run_length_encode(keys[order])
        self.blocks, block_lengths = run_length_encode(
            lengths_to_segment_ids(list_lengths) * self.span + sizes[order]
        )
        self.block_starts = lengths_to_offsets(block_lengths)
        self.entries = (
            lengths_to_segment_ids(block_lengths) * self.span + positions[order]
        )
        self.members = set_ids[order]

    def candidates(self, probe: ShingleSet) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of candidate matches for ``probe`` and the first key that each shares with it."""
        probe_size = len(probe.shingles)
        list_ids = find_sorted(self.keys, probe.prefix)
        prefix_positions = np.flatnonzero(list_ids >= 0)
        base_keys = list_ids[prefix_positions] * self.span
        suffix_lengths = probe_size - probe.unshared - prefix_positions
        max_sizes = (
            suffix_lengths
            * self.overlap_share.denominator
            // self.overlap_share.numerator
            - probe_size
        )
        start_blocks = np.searchsorted(
            self.blocks, base_keys + ceil_fraction(probe_size, self.threshold)
        )
        end_blocks = np.searchsorted(
            self.blocks, base_keys + np.minimum(max_sizes, self.span - 1), "right"
        )
        block_counts = np.maximum(end_blocks - start_blocks, 0)
        block_ids = concat_ranges(start_blocks, block_counts)

        sizes = self.blocks[block_ids] % self.span
        max_positions = sizes - ceil_fraction(probe_size + sizes, self.overlap_share)
        lengths = (
            np.searchsorted(
                self.entries, block_ids * self.span + max_positions, "right"
            )
            - self.block_starts[block_ids]
        )
        set_ids = self.members[concat_ranges(self.block_starts[block_ids], lengths)]
        first_match = np.full(self.count, len(probe.prefix))
        np.minimum.at(
            first_match,
            set_ids,
            np.repeat(np.repeat(prefix_positions, block_counts), lengths),
        )
        candidate_ids = np.flatnonzero(first_match < len(probe.prefix))
        return candidate_ids, probe.prefix[first_match[candidate_ids]]


class OverlapCounter:
    """Counts exact overlaps with the indexed sets, updating incrementally when a probe resembles the previous one."""

    def __init__(self, sets: Sequence[ShingleSet]):
        shingles = np.concatenate([s.shingles for s in sets])
        order = np.argsort(shingles)
        self.shingles = shingles[order]
        self.holders = lengths_to_segment_ids([len(s.shingles) for s in sets])[order]
        self.last = shingles[:0]
        self.last_overlaps = np.zeros(len(sets), np.int64)

    def of(self, shingles: np.ndarray) -> np.ndarray:
        added = shingles[find_sorted(self.last, shingles) < 0]
        removed = self.last[find_sorted(shingles, self.last) < 0]
        if len(added) + len(removed) < len(shingles):
            overlaps = self.last_overlaps + self._held(added) - self._held(removed)
        else:
            overlaps = self._held(shingles)
        self.last, self.last_overlaps = shingles, overlaps
        return overlaps

    def _held(self, shingles: np.ndarray) -> np.ndarray:
        starts = np.searchsorted(self.shingles, shingles)
        lengths = np.searchsorted(self.shingles, shingles, "right") - starts
        return np.bincount(
            self.holders[concat_ranges(starts, lengths)],
            minlength=len(self.last_overlaps),
        )
