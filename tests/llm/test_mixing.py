from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from fleetlake.llm import jobs
from fleetlake.llm.mixing import mix_sources, allocate_budget
from fleetlake.session import create_small_df
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_colliding_columns,
    words_of,
)

COLUMNS = "doc_id long, text string, lang string, source string"


@pytest.mark.parametrize(
    ("budget", "expected"),
    [
        (41, {"en a": 5, "en b": 5, "de c": 11, "de d": 20}),
        (200, {"en a": 10, "en b": 40, "de c": 50, "de d": 100}),
        (400, {"en a": 10, "en b": 60, "de c": 130, "de d": 200}),
        (1000, {"en a": 10, "en b": 60, "de c": 200, "de d": 730}),
        (9000, {"en a": 10, "en b": 60, "de c": 200, "de d": 1000}),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_propagating_up(
    spark, budget, expected
):
    capacities = {
        "web en a": 10,
        "web en b": 60,
        "web de c": 200,
        "wiki de d": 1000,
        "wiki de banned": 500,
    }
    leaves = [(path.split(), capacity) for path, capacity in capacities.items()]
    weights = {"domain": {}, "lang": {}, "source": {"banned": 0}}
    allocations = allocate_budget(
        create_small_df(spark, leaves, "path array<string>, capacity long"),
        weights,
        budget,
    )
    assert {
        " ".join(path[1:]): quota for path, quota in collect_rows(allocations)
    } == expected


def test_each_leaf_samples_exact_prefix_of_seeded_epoch_order(spark, spread_out):
    rng = Random(0)
    texts = (
        [generate_text(rng, rng.randrange(40)) for _ in range(900)]
        + EDGE_CASE_TEXTS
        + [generate_text(rng, 5000)]
    )
    paths = rng.choices(
        [("en", "hot"), ("en", "rare"), ("en", None), (None, "x")],
        [70, 2, 10, 18],
        k=len(texts),
    )
    rows = [
        (doc_id, text, *path)
        for doc_id, (text, path) in enumerate(zip(texts, paths, strict=True))
    ]
    docs = with_colliding_columns(create_small_df(spark, rows, COLUMNS).coalesce(3))
    mixed_df = mix_sources(
        docs, {"lang": {"en": 3}, "source": {}}, budget=16_000, max_epochs=3, seed=5
    )

    rank_cols = (
        F.xxhash64(F.lit(5), F.lit(epoch).cast("long"), F.xxhash64("doc_id", "text"))
        for epoch in range(3)
    )
    streams = defaultdict(list)
    for doc_id, ranks in collect_rows(docs.select("doc_id", F.array(*rank_cols))):
        streams[paths[doc_id]] += [
            (epoch, rank, doc_id) for epoch, rank in enumerate(ranks)
        ]
    small_leaves = ("en", "rare"), ("en", None)
    exhausted = {
        path: sum(len(words_of(texts[doc_id])) for *_, doc_id in streams[path])
        for path in small_leaves
    }
    expected = []
    for path, remaining in (
        exhausted | {("en", "hot"): 12_000 - sum(exhausted.values()), (None, "x"): 4000}
    ).items():
        for epoch, _, doc_id in sorted(streams[path]):
            size = len(words_of(texts[doc_id]))
            expected += [(doc_id, epoch, size, min(size, remaining), "mine")] * (
                remaining > 0 or path in exhausted
            )
            remaining -= size
    assert {epoch for _, epoch, *_ in expected} == {0, 1, 2}
    assert_same_rows(
        mixed_df.select("doc_id", "epoch", "n_tokens", "tokens_taken", "path"), expected
    )


def test_duplicate_rows_are_truncated_equally_and_empty_input_returns_no_rows(spark):
    docs = create_small_df(spark, [(None, "a b c d", "en", "s")] * 3, COLUMNS)
    assert (
        collect_rows(mix_sources(docs, {"source": {}}, budget=6).select("tokens_taken"))
        == [(2,)] * 3
    )
    assert collect_rows(mix_sources(docs.limit(0), {"source": {}})) == []


def test_job_meets_budget_and_target_weights_without_python_udfs(spark, medium_dir):
    mixed_df = jobs.mix_documents(spark, medium_dir)
    domain_tokens = Counter()
    for row in mixed_df.collect():
        domain_tokens[row.domain] += row.tokens_taken
    total = sum(
        len(words_of(row.text))
        for row in jobs.read_table(spark, medium_dir, "documents").collect()
    )
    assert domain_tokens.total() == total
    assert {
        name: count / total for name, count in domain_tokens.items()
    } == pytest.approx(jobs.TARGET_WEIGHTS["domain"], 1e-3)
    assert not any(
        keyword in get_physical_plan(mixed_df)
        for keyword in ("Python", "Arrow", "Pandas", "hashpartitioning")
    )
