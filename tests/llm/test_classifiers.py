import string
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.llm import jobs
from fleetlake.llm.block_max import BlockMaxIndex, SparseVector
from fleetlake.llm.learning import sample_labelled_examples
from fleetlake.llm.quality import fit_quality, score_quality, fit_word_vectors
from fleetlake.llm.toxicity import fit_toxicity, score_toxicity
from fleetlake.session import create_small_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

CLASSIFIERS = {
    "quality": (fit_quality, score_quality),
    "toxic": (fit_toxicity, score_toxicity),
}

# Synthetic toxic terms.
INSULTS = ["Grak", "wuxx!", "QYP", "(jex)", "hyx,"]


def create_labels_df(spark, labels, label_column="given"):
    return create_small_df(spark, labels, f"doc_id long, {label_column} int")


def generate_positive_text(rng, classifier_name):
    """Generate positive-class text: added insults for toxicity, or uppercase words ending in "?" for quality."""
    words = generate_text(rng, rng.randint(20, 200)).split()
    if classifier_name == "quality":
        return " ".join(f"{word.upper()}?" for word in words)
    return " ".join(rng.sample(words + rng.choices(INSULTS, k=3), len(words) + 3))


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_classifier_is_calibrated_on_noisy_labels_and_scores_edge_cases(spark, name):
    rng, (fit, score) = Random(0), CLASSIFIERS[name]
    true_labels = [int(rng.random() < 0.3) for _ in range(3000)]
    texts = [
        (
            generate_positive_text(rng, name)
            if label
            else generate_text(rng, rng.randint(20, 200))
        )
        for label in true_labels
    ]
    noisy_labels = [
        (i, label ^ (rng.random() < 0.1)) for i, label in enumerate(true_labels[:2500])
    ]
    edge_cases = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(rng, 50_000)]
    docs = documents(
        spark, texts + edge_cases, [*range(3000), *[None] * len(edge_cases)]
    )
    rows = score(
        docs, fit(docs, create_labels_df(spark, noisy_labels), "given")
    ).collect()

    assert len(rows) == len(texts + edge_cases) and {row.label for row in rows} == {
        "mine"
    }
    assert all(
        0 < row.score < 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    scores = {row.text: row.score for row in rows}
    assert scores[None] == pytest.approx(scores[""])
    held_out_scores = np.array([scores[text] for text in texts[2500:]])
    expected = np.array(true_labels[2500:])
    assert np.mean((held_out_scores >= 0.5) == expected) > 0.97
    assert [
        held_out_scores[expected == label].mean() for label in (0, 1)
    ] == pytest.approx([0.1, 0.9], abs=0.07)


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_scores_default_to_one_half_without_training_examples(spark, name):
    (fit, score), empty_df = CLASSIFIERS[name], documents(spark, [])
    model = fit(empty_df, create_labels_df(spark, [(1, 1)], name))
    assert collect_rows(score(empty_df, model)) == []
    assert (
        collect_rows(score(documents(spark, [None, "a"]), model).select("score"))
        == [(0.5,)] * 2
    )


@pytest.mark.parametrize(
    ("job", "label"),
    [(jobs.classify_quality, "quality"), (jobs.classify_toxicity, "toxic")],
)
def test_jobs_are_accurate_on_held_out_labels(spark, medium_dir, job, label):
    scored_df = (
        job(spark, medium_dir)
        .join(jobs.read_table(spark, medium_dir, "labels"), "doc_id")
        .where("held_out")
    )
    predicted, expected = np.array(collect_rows(scored_df.select("predicted", label))).T
    assert np.mean(predicted == expected) > 0.92
    assert predicted[expected == 1].mean() - predicted[expected == 0].mean() > 0.6


def test_sampled_examples_respect_limit_and_have_one_valid_label(spark):
    docs = documents(spark, list("abcdefg"), [1, 1, 2, 3, 4, 5, None])
    labels = create_labels_df(
        spark,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 7), (5, 0), (9, 1), (None, 1)],
    )
    examples = sample_labelled_examples(docs, labels, "given", most=10, seed=0)
    assert_same_rows(
        examples.select("doc_id", "text", "label"), [(1, "a", 1.0), (5, "f", 0.0)]
    )
    assert sample_labelled_examples(docs, labels, "given", most=1, seed=0).count() == 1


def test_word_vectors_are_independent_of_partitioning(spark):
    docs = documents(spark, [generate_text(Random(seed), 50) for seed in range(60)])
    assert (
        fit_word_vectors(docs) == fit_word_vectors(docs.repartition(5, "doc_id"))
    ).all()


def test_evidence_lists_nearest_neighbours_with_tf_idf_cosine_similarity(spark):
    rng = Random(2)
    texts = [
        generate_positive_text(rng, "toxic") if i % 4 == 0 else generate_text(rng, 80)
        for i in range(600)
    ]
    docs = documents(spark, texts)
    model = fit_toxicity(
        docs,
        docs.where("doc_id < 400").select(
            "doc_id", (F.col("doc_id") % 4 == 0).alias("toxic")
        ),
    )
    terms = np.array(model.terms.to_pylist())
    has_full_weight = model.strengths == 1
    assert sorted(terms[has_full_weight]) == ["grak", "hyx", "jex", "qyp", "wuxx"]

    def count_terms(text):
        words = [word.strip(string.punctuation).lower() for word in text.split()]
        return Counter(
            words
            + [
                f"{word[:length]}*"
                for word in words
                for length in (4, 6)
                if len(word) > length
            ]
        )

    counts = np.array(
        [
            [term_counts[term] for term in terms]
            for term_counts in map(count_terms, texts)
        ]
    )
    vectors = (
        (counts > 0)
        * (1 + np.log(counts.clip(min=1)))
        * (1 + np.log(601 / (1 + (counts > 0).sum(axis=0))))
    )
    length_feature = counts[:, has_full_weight].any(axis=1) * (
        1 + np.log([len(text.split()) for text in texts])
    )
    vectors = np.column_stack([vectors * model.strengths, length_feature])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1e-9)
    for row in score_toxicity(docs, model).collect():
        cosines = vectors @ vectors[row.doc_id]
        top_cosines = sorted(cosines[model.examples.doc_ids], reverse=True)[
            : len(row.evidence)
        ]
        assert row.terms == terms[counts[row.doc_id] > 0].tolist() and bool(
            row.evidence
        ) == bool(row.terms)
        assert (
            counts[row.doc_id, has_full_weight].any()
            == bool(row.predicted)
            == (row.doc_id % 4 == 0)
        )
        assert [neighbour.cosine for neighbour in row.evidence] == pytest.approx(
            top_cosines
        )
        assert [
            cosines[neighbour.doc_id] for neighbour in row.evidence
        ] == pytest.approx(top_cosines)


def test_flags_insults_seen_in_only_three_training_examples(spark):
    rng = Random(4)
    labels = create_labels_df(
        spark, [(i, int(i < 480)) for i in range(260, 1280)], "toxic"
    )
    examples = sample_labelled_examples(
        documents(spark, [""] * 1280), labels, "toxic", most=2000, seed=0
    )
    toxic_rows = sorted(examples.where("label = 1").collect())
    train_rows, held_out_rows = (
        [row for row in toxic_rows if row.held_back == held_out]
        for held_out in (False, True)
    )
    # Each synthetic insult appears in at most three training examples and in one unlabelled document.
    insults = {i: f" x{i}" for i in range(60)}
    insults |= {row.doc_id: f" x{i // 3}" for i, row in enumerate(train_rows)}
    insults |= {row.doc_id: f" x{i}" for i, row in enumerate(held_out_rows)}
    docs = documents(
        spark, [generate_text(rng, 30) + insults.get(i, "") for i in range(1280)]
    )
    model = fit_toxicity(docs, labels)
    flagged_ids = {
        row.doc_id
        for row in score_toxicity(docs, model).where("predicted = 1").collect()
    }
    assert len(flagged_ids.intersection(range(60))) >= 48
    assert len(flagged_ids.intersection(range(60, 260))) <= 4


def test_term_can_be_toxic_in_short_text_but_not_in_long_text(spark):
    rng = Random(3)
    lengths = [(30, 100, 3000, 100)[i % 4] + rng.randrange(30) for i in range(600)]
    docs = documents(
        spark,
        [
            generate_text(rng, length) + " grak" * (i % 2 == 0)
            for i, length in enumerate(lengths)
        ],
    )
    model = fit_toxicity(
        docs,
        create_labels_df(spark, [(i, int(i % 4 == 0)) for i in range(400)], "toxic"),
    )
    flagged_df = score_toxicity(docs, model).where("predicted = 1").select("doc_id")
    assert_same_rows(flagged_df, [(i,) for i in range(0, 600, 4)])


def test_block_max_search_matches_brute_force_with_many_ties():
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 4, (3100, 30)) * (rng.random((3100, 30)) < 0.1) / 4
    sparse = [SparseVector(np.flatnonzero(row), row[row > 0]) for row in dense]
    index = BlockMaxIndex(sparse[:3000], 30)
    for query, dot_products in zip(
        sparse[3000:], dense[3000:] @ dense[:3000].T, strict=True
    ):
        top_k = [
            i for i in np.argsort(-dot_products, kind="stable")[:7] if dot_products[i]
        ]
        assert [result.tolist() for result in index.nearest(query, 7)] == [
            top_k,
            dot_products[top_k].tolist(),
        ]
