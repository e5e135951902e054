from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.llm import buckets, jaccard, jobs
from fleetlake.llm.set_index import BlockIndex, OverlapCounter, ShingleSet
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    components,
    documents,
    generate_text,
    sql_rows,
    words_of,
)


def brute_force_clusters(texts, width, threshold):
    shingle_sets = []
    for text in texts:
        words = words_of(text, lower=True)
        shingle_sets.append(
            {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, bool(words)))
            }
        )
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if left
        and (overlap := len(left & right))
        >= Fraction(str(threshold)) * (len(left) + len(right) - overlap)
    ]
    cluster_ids = components(range(len(shingle_sets)), edges)
    degree = Counter(node for edge in edges for node in edge)
    return [
        (node, len(shingles), cluster_ids[node], degree[node])
        for node, shingles in enumerate(shingle_sets)
    ]


def generate_near_duplicates(rng):
    """Generate chains and clusters of edited texts, with similarities on both sides of any threshold."""
    passage, texts = generate_text(rng, 60), []
    for length, num_variants in [(6, 20), (25, 30), (70, 120), (300, 40), (30_000, 2)]:
        variants = [generate_text(rng, length).split()]
        while len(variants) < num_variants:
            words = list(rng.choice(variants))
            position = rng.randrange(length)
            words[position : position + rng.randrange(3)] = generate_text(
                rng, rng.randrange(3)
            ).split()
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [
        f"{passage} {generate_text(rng, rng.randrange(25))}" for _ in range(60)
    ] + [passage.upper()] * 100
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.5)])
def test_edges_and_components_match_brute_force_across_buckets_and_tiles(
    spark, monkeypatch, width, threshold
):
    monkeypatch.setattr(buckets, "BYTES_PER_GROUP", 60_000)
    monkeypatch.setattr(jaccard, "SETS_PER_SLICE", 24)
    monkeypatch.setattr(jaccard, "FILTER_WORDS", 4)
    texts = generate_near_duplicates(Random(width))
    expected = brute_force_clusters(texts, width, threshold)
    assert len({degree for *_, degree in expected}) > 10
    assert_same_rows(
        jaccard.similar_documents(documents(spark, texts), width, threshold), expected
    )


def test_handles_null_duplicate_and_extreme_ids_and_pair_at_threshold(spark):
    nine_words, min_id = "a b c d e f g h i", -(2**63)
    docs = documents(
        spark,
        [nine_words, f"{nine_words} j", nine_words, "z", "z"],
        [2**63 - 1, min_id, None, 5, 5],
    )
    expected = [
        (2**63 - 1, 9, min_id, 1),
        (min_id, 10, min_id, 1),
        (None, 9, None, 0),
        (5, 1, 5, 1),
        (5, 1, 5, 1),
    ]
    assert_same_rows(jaccard.similar_documents(docs, 1, 0.9), expected)


def test_texts_with_same_id_do_not_share_edges(spark):
    text_a = "a b c d e f g h i"
    text_b = "k l m n o p q r s"
    docs = documents(
        spark, [text_a, f"{text_a} j", text_b, f"{text_b} t", "z"], [1, 5, 5, 7, 5]
    )
    expected = [(1, 9, 1, 1), (5, 10, 1, 1), (5, 9, 5, 1), (7, 10, 5, 1), (5, 1, 5, 0)]
    assert_same_rows(jaccard.similar_documents(docs, 1, 0.9), expected)


def test_keeps_one_row_per_cluster_with_duplicate_ids(spark):
    text_a = "a b c d e f g h i"
    text_b = "k l m n o p q r s"
    kept = [
        (1, text_a),
        (5, text_b),
        (5, "alone"),
        (8, "twice"),
        (9, None),
        (9, None),
        (None, text_a),
        (None, text_a),
    ]
    dropped = [
        (2, text_a),
        (5, f"{text_a} j"),
        (5, f"{text_b} t"),
        (7, text_b),
        (8, "twice"),
    ]
    ids, texts = zip(*dropped, *kept, strict=True)
    docs = documents(spark, texts, ids).withColumn(
        "notes", F.create_map(F.lit("seen"), F.lit(1))
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs, 1, 0.9)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "row"),
        [(*row, "mine") for row in kept],
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(jaccard.similar_documents(documents(spark, []))) == []


def test_job_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        jobs.join_similar_documents(spark, small_dir),
        sql_rows(jobs.SIMILAR_DOCUMENTS_SQL, small_dir),
    )


def test_block_index_applies_length_and_position_filters():
    def make_shingle_set(position, size):
        return ShingleSet(np.arange(size, dtype=np.uint64), position, np.array([7]))

    indexed = [
        make_shingle_set(0, 100),
        make_shingle_set(5, 100),
        make_shingle_set(6, 100),
        make_shingle_set(0, 89),
        make_shingle_set(0, 112),
    ]
    assert BlockIndex(indexed, Fraction(9, 10)).candidates(make_shingle_set(0, 100))[
        0
    ].tolist() == [0, 1]


def test_overlap_counter_reads_posting_lists_only_for_changed_shingles(monkeypatch):
    counter = OverlapCounter(
        [
            ShingleSet(np.arange(start, 100, dtype=np.uint64), 0, None)
            for start in (0, 50)
        ]
    )
    lookups = []
    assert counter.of(np.arange(100, dtype=np.uint64)).tolist() == [100, 50]
    original_held = counter._held
    monkeypatch.setattr(
        counter,
        "_held",
        lambda shingles: lookups.extend(shingles) or original_held(shingles),
    )
    assert counter.of(np.arange(2, 101, dtype=np.uint64)).tolist() == [98, 50]
    assert sorted(lookups) == [0, 1, 100]
