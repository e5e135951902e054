"""SimHash sketches (Charikar, STOC 2002). Each bit differs between two vectors with probability angle / pi."""

import math

import numpy as np

# Allowed false negative rate for pairs exactly at the similarity threshold. More similar pairs are missed less often.
FALSE_NEGATIVE_RATE = 0.001


def compute_simhash_sketches(vectors: np.ndarray, words: int, seed: int) -> np.ndarray:
    """Return a sketch of ``64 * words`` bits per row, where each bit is the sign of a random projection."""
    dim = vectors.shape[1]
    hyperplanes = np.random.default_rng([seed, dim]).standard_normal((dim, 64 * words))
    return np.packbits(vectors @ hyperplanes > 0, axis=1).view(np.uint64)


def compute_hamming_threshold(cosine: float, words: int) -> int:
    """Return the Hamming distance that pairs at this cosine exceed with probability at most ``FALSE_NEGATIVE_RATE``."""
    mismatch_prob = math.acos(cosine) / math.pi
    distance_pmf = np.ones(1)
    for _ in range(64 * words):
        distance_pmf = np.convolve(distance_pmf, [1 - mismatch_prob, mismatch_prob])
    return int(np.searchsorted(np.cumsum(distance_pmf), 1 - FALSE_NEGATIVE_RATE))


def find_close_pairs(
    sketches: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique pairs of row indices whose Hamming distance is at most ``max_distance``."""
    distances = np.zeros((len(sketches), len(sketches)), np.uint16)
    for word in np.ascontiguousarray(sketches.T):
        distances += np.bitwise_count(word[:, None] ^ word)
    return np.nonzero(np.triu(distances <= max_distance, 1))
