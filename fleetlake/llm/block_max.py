"""Exact top-k search by dot product over sparse vectors, with block-max inverted lists (Ding and Suel, SIGIR 2011)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from fleetlake.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_length_encode,
)

BLOCK_SIZE = 64


class SparseVector(NamedTuple):
    """A sparse vector with ``terms`` in ascending order and positive ``weights``."""

    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """An inverted index that splits posting lists into runs at block boundaries and stores each run's max weight."""

    def __init__(self, vectors: Sequence[SparseVector], term_count: int):
        terms = np.concatenate(
            [np.zeros(0, np.int64), *(vector.terms for vector in vectors)]
        )
        weights = np.concatenate([np.zeros(0), *(vector.weights for vector in vectors)])
        order = np.argsort(terms, kind="stable")
        self.block_count = len(vectors) // BLOCK_SIZE + 1
        self.vectors = lengths_to_segment_ids(
            np.array([len(vector.terms) for vector in vectors], np.int64)
        )[order]
        self.weights = weights[order]
        run_keys, self.run_lengths = run_length_encode(
            terms[order] * self.block_count + self.vectors // BLOCK_SIZE
        )
        self.run_starts, self.run_blocks = (
            lengths_to_offsets(self.run_lengths)[:-1],
            run_keys % self.block_count,
        )
        self.run_maxima = np.maximum.reduceat(self.weights, self.run_starts)
        self.term_offsets = np.searchsorted(
            run_keys, np.arange(term_count + 1) * self.block_count
        )

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the top ``k`` vectors by positive dot product, breaking ties by lowest ID.

        Blocks are scanned by descending upper bound, in batches that double in size, until none can improve the result.
        """
        starts = self.term_offsets[query.terms]
        lengths = self.term_offsets[query.terms + 1] - starts
        runs = concat_ranges(starts, lengths)
        query_weights = np.repeat(query.weights, lengths)
        blocks = self.run_blocks[runs]
        upper_bounds = np.bincount(
            blocks, query_weights * self.run_maxima[runs], self.block_count
        )
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        top_ids = np.zeros(0, np.int64)
        scores = np.zeros(0)
        batch_size = 4
        while len(pending):
            block_mask = np.zeros(self.block_count, bool)
            block_mask[pending[:batch_size]] = True
            run_mask = block_mask[blocks]
            run_lengths = self.run_lengths[runs[run_mask]]
            postings = concat_ranges(self.run_starts[runs[run_mask]], run_lengths)
            batch_ids, inverse = np.unique(self.vectors[postings], return_inverse=True)
            batch_scores = np.bincount(
                inverse,
                np.repeat(query_weights[run_mask], run_lengths)
                * self.weights[postings],
            )
            top_ids = np.concatenate([top_ids, batch_ids])
            scores = np.concatenate([scores, batch_scores])
            top_k = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            if len(top_ids) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return top_ids, scores
