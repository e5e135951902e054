"""Near-duplicate embedding detection with a forest of random-projection spill trees (Liu et al., NIPS 2004).

1. Route each distinct vector through every tree, shuffling only a compact SimHash sketch to each of its leaves.
2. Within a leaf, group vectors with similar sketches into a neighbourhood, keyed by its minimum fingerprint (the
   ``anchor``). Trees that find the same neighbourhood therefore produce the same key.
3. Only then shuffle the full vectors, once per neighbourhood they belong to, and verify the candidate pairs.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    mix64,
)
from fleetlake.llm.learning import sample_by_hash
from fleetlake.llm.links import (
    FINGERPRINT_COLUMNS,
    LINK_SUMMARY_SCHEMA,
    group_by_fingerprint,
    replicate_to_tiles,
    assign_components,
    find_component_roots,
    split_tile,
    summarize,
)
from fleetlake.llm.sketches import (
    find_close_pairs,
    compute_simhash_sketches,
    compute_hamming_threshold,
)
from fleetlake.llm.tasks import Columns, map_groups, ship_package, stored
from fleetlake.operators.relational import lookup

# Only vectors that match on these columns are compared.
BLOCKING_KEYS = ("label", "length")

# A leaf that still exceeds this size after splitting skips sketch comparison and becomes a single neighbourhood.
SKETCHES_PER_TASK = 2048

# Larger neighbourhoods are split into slices of about this many vectors.
VECTORS_PER_SLICE = 1024

# Number of random projection directions shared by the nodes at one level of a tree.
DIRECTIONS_PER_LEVEL = 8

# Minimum number of sampled vectors needed to fit a node's split. Other nodes split at the sample mean.
MIN_FIT_SAMPLES = 32


@dataclass(frozen=True)
class RandomProjectionForest:
    """Spill trees with nodes in binary heap order. A node's id is ``heap_index * trees + tree_index``."""

    directions: np.ndarray
    centre: np.ndarray
    cuts: np.ndarray
    trees: int
    margin: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, trees: int, depth: int, margin: float, seed: int
    ) -> Self:
        shape = depth, sample.shape[1], trees * DIRECTIONS_PER_LEVEL
        directions = np.random.default_rng(seed).standard_normal(shape)
        cuts = np.zeros(trees * (2 + 4 * len(sample) // MIN_FIT_SAMPLES))
        forest = cls(
            directions, sample.sum(axis=0) / max(len(sample), 1), cuts, trees, margin
        )
        rows, node_ids = forest._roots(len(sample))
        for level in range(depth):
            projections = forest._heights(sample, rows, node_ids, level)
            for node_id in np.flatnonzero(
                np.bincount(node_ids[node_ids < len(cuts)]) >= MIN_FIT_SAMPLES
            ):
                cuts[node_id] = _find_best_split(
                    projections[node_ids == node_id], margin
                )
            node_ids = forest._children(
                node_ids, projections > forest._cuts_at(node_ids)
            )
        return forest

    def leaves(self, vectors: np.ndarray, depths: np.ndarray) -> pa.Array:
        """Return each unit vector's sorted leaf ids. Vectors within the margin of a split go to both children."""
        rows, node_ids = self._roots(len(vectors))
        needed = (depths[rows] > 0) | (node_ids == self.trees)
        rows, node_ids = rows[needed], node_ids[needed]
        for level in range(depths.max(initial=0)):
            deltas = self._heights(vectors, rows, node_ids, level) - self._cuts_at(
                node_ids
            )
            done = depths[rows] <= level
            low = ~done & (deltas <= self.margin)
            high = ~done & (deltas > -self.margin)
            rows = np.concatenate([rows[done], rows[low], rows[high]])
            node_ids = np.concatenate(
                [
                    node_ids[done],
                    self._children(node_ids[low], 0),
                    self._children(node_ids[high], 1),
                ]
            )
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(vectors)))
        return pa.ListArray.from_arrays(offsets, node_ids[np.lexsort((node_ids, rows))])

    def _roots(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.arange(count), self.trees), np.tile(
            np.arange(self.trees, 2 * self.trees), count
        )

    def _children(self, node_ids: np.ndarray, high: np.ndarray | int) -> np.ndarray:
        return node_ids + (node_ids // self.trees + high) * self.trees

    def _heights(
        self, vectors: np.ndarray, rows: np.ndarray, node_ids: np.ndarray, level: int
    ) -> np.ndarray:
        direction_idx = (mix64(node_ids) % DIRECTIONS_PER_LEVEL).astype(np.int64)
        projected = (vectors - self.centre) @ self.directions[level]
        return projected[
            rows, node_ids % self.trees * DIRECTIONS_PER_LEVEL + direction_idx
        ]

    def _cuts_at(self, node_ids: np.ndarray) -> np.ndarray:
        return np.where(
            node_ids < len(self.cuts), self.cuts.take(node_ids, mode="clip"), 0
        )


def cluster_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    trees: int = 8,
    leaf_size: int = 512,
    spill: float = 0.4,
    sample_size: int = 8192,
    seed: int = 0,
    sketch_words: int = 2,
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of other rows linked directly), ``component_id``
    (minimum id in the connected component) and ``kept`` (whether ``vec_id`` equals ``component_id``).

    Every link is verified in double precision, but a pair is missed if every tree separates it. Each label is split
    until its leaves hold about ``leaf_size`` vectors. Splits overlap by ``spill`` times the distance at the threshold:
    with the defaults, each level separates 2% of the pairs at the threshold and replicates 6% of the vectors. The
    upper splits are fitted on ``sample_size`` vectors. All vectors are indexed, and leaves are compared in full
    regardless of size. Sketches have ``sketch_words`` * 64 bits and miss a further 0.1% of pairs at the threshold.
    Longer sketches leave fewer vectors to verify, which helps when unrelated vectors have similarities of 0.7 or more.

    A row is never linked if its id or label is null, or its vector is null, empty, zero, or has a null or non-finite
    element. Only vectors of equal length are compared. Duplicate rows are treated like any other exact match.
    Vectors that share an id are linked only if they are similar. Other columns are ignored.
    """
    if not 0 < threshold < 1 or min(trees, leaf_size, sketch_words) < 1 or spill < 0:
        raise ValueError(
            "threshold must lie between 0 and 1, counts and sizes be positive, and spill not negative"
        )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    fingerprints = {
        name: F.when(is_valid, F.xxhash64(F.lit(name), "label", "embedding"))
        for name in FINGERPRINT_COLUMNS
    }
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding"
    ).withColumns(fingerprints)
    distinct_vectors = group_by_fingerprint(
        rows.where(is_valid),
        "vec_id",
        "label",
        "embedding",
        F.size("embedding").alias("length"),
    )

    depth = F.greatest(F.ceil(F.log2(F.count("*") / leaf_size)), F.lit(0))
    depths = stored(distinct_vectors.groupBy(*BLOCKING_KEYS).agg(depth.alias("depth")))
    max_depth, max_length = depths.agg(
        F.max("depth"), F.max(F.when(F.col("depth") > 0, F.col("length")))
    ).first()
    sampled_rows = sample_by_hash(
        distinct_vectors.select("least_id", "embedding"), "least_id", sample_size, seed
    )
    sample = _to_normalized_matrix(sampled_rows["embedding"], max_length or 1)
    forest = RandomProjectionForest.fit(
        sample, trees, max_depth or 0, spill * math.sqrt(2 - 2 * threshold), seed
    )

    leaf_members = _assign_leaves(
        lookup(distinct_vectors, depths, BLOCKING_KEYS), forest, sketch_words, seed
    )
    anchors = stored(
        _find_anchors(leaf_members, compute_hamming_threshold(threshold, sketch_words))
    )
    tiles = replicate_to_tiles(_build_neighbourhoods(distinct_vectors, anchors))
    link_summaries = map_groups(
        tiles,
        [*BLOCKING_KEYS, "anchor", "tile"],
        partial(_verify_tile_pairs, threshold=threshold),
        LINK_SUMMARY_SCHEMA,
    )
    components = assign_components(
        rows.select("vec_id", *FINGERPRINT_COLUMNS),
        "vec_id",
        distinct_vectors,
        link_summaries,
    )
    is_representative = F.col("vec_id").eqNullSafe(F.col("component_id"))
    return components.select(
        "vec_id", "n_links", "component_id", is_representative.alias("kept")
    )


def _assign_leaves(
    vectors: DataFrame, forest: RandomProjectionForest, words: int, seed: int
) -> DataFrame:
    """Return one row per vector and ``leaf``, with the high half of the vector's fingerprint and its ``sketch``."""
    ship_package(vectors.sparkSession)

    @F.arrow_udf("array<long>")
    def find_leaves(embeddings: pa.Array, depths: pa.Array) -> pa.Array:
        return forest.leaves(
            _to_normalized_matrix(embeddings, len(forest.centre)), depths.to_numpy()
        )

    @F.arrow_udf("binary")
    def compute_sketches(embeddings: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(embeddings).to_numpy()
        sketches = np.zeros((len(lengths), words), np.uint64)
        for length in np.unique(lengths):
            mask = lengths == length
            sketches[mask] = compute_simhash_sketches(
                _to_scaled_matrix(embeddings.filter(mask), length), words, seed
            )
        return pa.array([row.tobytes() for row in sketches], pa.binary())

    index_columns = find_leaves("embedding", "depth").alias("leaves"), compute_sketches(
        "embedding"
    ).alias("sketch")
    routed = stored(vectors.select(*BLOCKING_KEYS, "print_high", *index_columns))
    return routed.withColumn("leaf", F.explode("leaves")).drop("leaves")


def _find_anchors(members: DataFrame, hamming_threshold: int) -> DataFrame:
    """Return each vector's sorted neighbourhood ``anchors``, at most one per leaf. Vectors with none are omitted."""

    def cluster_leaf(leaf: pa.Table) -> Columns:
        sketches = np.frombuffer(
            b"".join(leaf["sketch"].to_numpy()), np.uint64
        ).reshape(len(leaf), -1)
        fingerprints = leaf["print_high"].to_numpy()
        pairs = find_close_pairs(sketches, hamming_threshold)
        paired = np.flatnonzero(np.bincount(np.concatenate(pairs)))
        return {
            "print_high": fingerprints[paired],
            "anchor": find_component_roots(fingerprints, *pairs)[paired],
        }

    keys = [*BLOCKING_KEYS, "leaf"]
    leaf_sizes = members.groupBy(*keys).agg(
        F.count("*").alias("vectors"), F.min("print_high").alias("anchor")
    )
    oversized_leaves = stored(leaf_sizes.where(F.col("vectors") > SKETCHES_PER_TASK))
    oversized_anchors = lookup(members.drop("sketch"), oversized_leaves, keys).select(
        "print_high", "anchor"
    )
    sketch_anchors = map_groups(
        lookup(members, oversized_leaves, keys, "left_anti"),
        keys,
        cluster_leaf,
        "print_high long, anchor long",
    )
    return (
        sketch_anchors.union(oversized_anchors)
        .groupBy("print_high")
        .agg(F.sort_array(F.collect_set("anchor")).alias("anchors"))
    )


def _build_neighbourhoods(vectors: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return one row per vector and ``anchor``, with its ``earlier`` anchors and the neighbourhood's ``slices``."""
    n_slices = F.ceil(F.count("*") / VECTORS_PER_SLICE).alias("slices")
    slice_counts = (
        anchors.select(F.explode("anchors").alias("anchor"))
        .groupBy("anchor")
        .agg(n_slices)
    )
    exploded = vectors.join(anchors, "print_high").select(
        "*", F.posexplode("anchors").alias("rank", "anchor")
    )
    earlier_anchors = F.slice("anchors", 1, F.col("rank")).alias("earlier")
    members = exploded.select(
        *BLOCKING_KEYS, "node", "copies", "embedding", "anchor", earlier_anchors
    )
    return lookup(
        members, stored(slice_counts.where(F.col("slices") > 1)), "anchor", "left"
    ).fillna({"slices": 1})


def _find_best_split(projections: np.ndarray, margin: float) -> float:
    """Find the split that minimizes candidate pairs: near the median, unless a dense cluster there would spill."""
    projections = np.sort(projections)
    n_low = np.searchsorted(projections, projections + 2 * margin, "right")
    n_high = len(projections) - np.searchsorted(projections, projections, "right")
    return projections[np.argmin(n_low**2 + n_high**2)] + margin


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Convert vectors to float64 rows, padded or truncated to ``length``, scaled exactly so squares cannot overflow."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()[
        concat_ranges(lengths_to_offsets(lengths)[:-1], np.minimum(lengths, length))
    ]
    matrix = np.zeros((len(lengths), length))
    matrix[np.arange(length) < lengths[:, None]] = values
    return np.ldexp(matrix, -np.frexp(abs(matrix).max(axis=1, keepdims=True))[1])


def _to_normalized_matrix(
    vectors: pa.Array | pa.ChunkedArray, length: int
) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors, length)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(min=1e-300)


def _verify_tile_pairs(tile: pa.Table, threshold: float) -> Columns:
    """Verify a tile's pairs by cosine similarity, counting each only in the first neighbourhood its vectors share."""
    vectors = _to_scaled_matrix(tile["embedding"], tile["length"][0].as_py())
    norms, (left_rows, right_rows, is_diagonal) = np.linalg.norm(
        vectors, axis=1
    ), split_tile(tile)
    is_similar = (
        vectors[left_rows]
        @ vectors[right_rows].T
        / np.outer(norms[left_rows], norms[right_rows])
        >= threshold
    )
    if is_diagonal:
        is_similar = np.triu(is_similar, 1)
    left_matched = is_similar.any(axis=1)
    right_matched = is_similar.any(axis=0)
    left_rows = left_rows[left_matched]
    right_rows = right_rows[right_matched]
    is_similar = is_similar[left_matched][:, right_matched]

    anchor_rows = lengths_to_segment_ids(
        pc.list_value_length(tile["earlier"]).to_numpy()
    )
    is_matched = np.isin(anchor_rows, np.concatenate([left_rows, right_rows]))
    anchors, anchor_idx = np.unique(
        pc.list_flatten(tile["earlier"]).to_numpy()[is_matched], return_inverse=True
    )
    membership = np.zeros((len(tile), len(anchors)), np.float32)
    membership[anchor_rows[is_matched], anchor_idx] = 1
    left, right = np.nonzero(
        is_similar & (membership[left_rows] @ membership[right_rows].T == 0)
    )
    return summarize(tile, left_rows[left], right_rows[right])
