import math

import numpy as np
import pytest

from fleetlake.llm import forest
from fleetlake.llm.forest import RandomProjectionForest, cluster_similar_vectors
from fleetlake.llm.sketches import (
    find_close_pairs,
    compute_simhash_sketches,
    compute_hamming_threshold,
)
from fleetlake.session import create_small_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import components, with_colliding_columns


def table(spark, rows, element_type="float"):
    return with_colliding_columns(
        create_small_df(
            spark, rows, f"vec_id long, embedding array<{element_type}>, label int"
        ).coalesce(3)
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("crowd", [forest.SKETCHES_PER_TASK, 100])
def test_recall_against_brute_force_with_skewed_cluster_sizes(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(forest, "SKETCHES_PER_TASK", crowd)
    monkeypatch.setattr(forest, "VECTORS_PER_SLICE", 200)
    rng = np.random.default_rng(0)
    centroids = l2_normalize(rng.standard_normal((500, 32)))[
        np.r_[np.zeros(800, int), rng.integers(500, size=1600)]
    ]
    vectors = (
        centroids + 0.14 * l2_normalize(rng.standard_normal(centroids.shape))
    ).astype(np.float32)
    vectors[-100:], labels = vectors[1000], rng.integers(2, size=len(vectors))
    unit_vectors = l2_normalize(vectors.astype(float))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    true_components = components(
        range(len(labels)), np.argwhere(np.triu(adjacency)).tolist()
    )

    rows = zip(range(len(labels)), vectors.tolist(), labels.tolist(), strict=True)
    ids, degrees, cluster_ids, kept = np.array(
        sorted(collect_rows(cluster_similar_vectors(table(spark, rows), leaf_size=32)))
    ).T
    assert (degrees <= adjacency.sum(axis=1)).all()
    for subset in (slice(800), slice(800, -100)):
        assert degrees[subset].sum() >= 0.99 * adjacency[subset].sum() > 500
    assert all(
        true_components[vec_id] == true_components[cluster_id]
        for vec_id, cluster_id in zip(ids, cluster_ids, strict=True)
    )
    assert np.mean(cluster_ids == [true_components[vec_id] for vec_id in ids]) > 0.99
    assert (kept == (ids == cluster_ids)).all()


def test_invalid_vectors_and_mismatched_labels_remain_singletons(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    singletons = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    singletons += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0], 2),
        (33, [1.0, 0.0, 0.0], 1),
    ]
    singletons += [(34, [1.0, -0.21], 1), (None, [1.0, 0.0], 1)]
    clustered = [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [1e300, 2e299], 1),
        (3, [1e-300, -0.0], 1),
    ]
    expected = [(row[0], 0, row[0], True) for row in singletons] + [
        (row[0], 3, 1, row[0] == 1) for row in clustered
    ]
    assert_same_rows(
        cluster_similar_vectors(table(spark, singletons + clustered, "double")),
        expected,
    )


def test_vectors_with_duplicate_ids_are_clustered_independently(spark):
    rows = [
        (1, [1.0, 0.0], 1),
        (5, [1.0, 0.1], 1),
        (5, [0.0, 1.0], 1),
        (7, [0.1, 1.0], 1),
        (5, [1.0, 0.0], 2),
    ]
    expected = [
        (1, 1, 1, True),
        (5, 1, 1, False),
        (5, 1, 5, True),
        (7, 1, 5, False),
        (5, 0, 5, True),
    ]
    assert_same_rows(cluster_similar_vectors(table(spark, rows)), expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(cluster_similar_vectors(table(spark, []))) == []


def test_splits_overlap_slightly_without_replicating_dense_clusters():
    rng = np.random.default_rng(1)
    vectors = l2_normalize(rng.standard_normal((6000, 64)))
    vectors[:2000] = l2_normalize(vectors[0] + 0.03 * vectors[2000:4000])
    leaves = RandomProjectionForest.fit(
        vectors, trees=4, depth=7, margin=0.08, seed=0
    ).leaves(vectors, np.full(6000, 7))
    leaves_per_tree = leaves.value_lengths().to_numpy() / 4
    assert leaves_per_tree[:2000].mean() < 2
    assert leaves_per_tree[2000:].mean() == pytest.approx(1.06**7, abs=0.3)


def test_simhash_keeps_pairs_at_threshold_and_rejects_unrelated_vectors():
    rng = np.random.default_rng(2)
    anchors = l2_normalize(rng.standard_normal((1000, 64)))
    noise = rng.standard_normal((1000, 64))
    neighbours = 0.98 * anchors + math.sqrt(1 - 0.98**2) * l2_normalize(
        noise - anchors * (noise * anchors).sum(axis=1, keepdims=True)
    )
    left, right = find_close_pairs(
        compute_simhash_sketches(np.vstack([anchors, neighbours]), words=2, seed=0),
        compute_hamming_threshold(0.98, words=2),
    )
    assert (right - left == 1000).all()
    assert len(left) >= 995
