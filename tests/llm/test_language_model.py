import math
import zlib
from collections import Counter
from itertools import pairwise, product
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from fleetlake.llm import buckets, jobs
from fleetlake.llm.arrays import mix64, unpack_arrays
from fleetlake.llm.pitman_yor import KEY_MASK, Priors, fit_language_model, score_texts
from fleetlake.llm.seating import (
    sample_log_auxiliary,
    sample_table_counts,
    log_stirling,
)
from fleetlake.llm.words import hash_words
from fleetlake.session import shared_folder
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, words_of

END_TOKEN = ""


def seatings(customers):
    """Return the table sizes of every Chinese restaurant process seating of ``customers`` distinct customers."""
    if not customers:
        return [[]]
    previous = seatings(customers - 1)
    joined = [
        [*sizes[:i], size + 1, *sizes[i + 1 :]]
        for sizes in previous
        for i, size in enumerate(sizes)
    ]
    return joined + [[*sizes, 1] for sizes in previous]


def test_gibbs_sampler_converges_to_enumerated_posterior():
    customers = [5, 3]
    parent_probs = [0.7, 0.3]
    discount = 0.6
    strength = 1.5
    chains = 40_000
    posterior = Counter()
    for seating in product(*map(seatings, customers)):
        tables = tuple(map(len, seating))
        new_table_weight = math.prod(
            strength + discount * i for i in range(sum(tables))
        )
        existing_table_weight = math.prod(
            i - discount for sizes in seating for size in sizes for i in range(1, size)
        )
        posterior[tables] += (
            new_table_weight
            * existing_table_weight
            * math.prod(np.power(parent_probs, tables))
        )

    rng, tables = np.random.default_rng(0), np.ones((chains, 2), int)
    for _ in range(20):
        log_rates = sample_log_auxiliary(tables.sum(axis=1), discount, strength, rng)[
            :, None
        ] + np.log(parent_probs)
        tables = sample_table_counts(
            np.tile(customers, chains), log_rates.ravel(), discount, rng
        ).reshape(chains, 2)
    state_counts = Counter(map(tuple, tables.tolist()))
    for state, weight in posterior.items():
        assert state_counts[state] / chains == pytest.approx(
            weight / posterior.total(), abs=0.008
        )


@pytest.mark.parametrize("rate", [1e-6, 0.5, 10, 60, 1000])
@pytest.mark.parametrize("discount", [0.3, 0.8])
@pytest.mark.parametrize(("customers", "error"), [(200, 0.02), (600, 0.04)])
def test_sampled_table_counts_approximate_exact_mean_for_frequent_words(
    customers, error, discount, rate
):
    support = np.arange(customers + 1)
    log_weights = log_stirling(discount, customers)[customers] + support * math.log(
        rate
    )
    exact_mean = np.average(support, weights=np.exp(log_weights - log_weights.max()))
    samples = sample_table_counts(
        np.full(20_000, customers),
        np.full(20_000, math.log(rate)),
        discount,
        np.random.default_rng(0),
    )
    assert samples.mean() == pytest.approx(exact_mean, rel=error)


def test_counts_are_exact_and_conditional_probabilities_sum_to_one(spark, monkeypatch):
    monkeypatch.setattr(buckets, "BYTES_PER_GROUP", 20_000)
    rng = Random(0)
    vocabulary = sorted(set(generate_text(rng, 60).split()))
    train_texts = [
        " ".join(rng.choices(vocabulary, k=count))
        for count in [6000, *rng.choices(range(20), k=200)]
    ]
    train_texts += EDGE_CASE_TEXTS[:7] + ["one two"] * 100
    model = fit_language_model(documents(spark, train_texts), burn_in=1, samples=2)

    token_counts = Counter(
        token
        for text in train_texts
        for token in [*words_of(text, lower=True), END_TOKEN]
    )
    words = [*(word for word in token_counts if word), "unseen"]
    texts = [
        *EDGE_CASE_TEXTS,
        *train_texts,
        *words,
        *map(" ".join, product(words, words)),
        generate_text(rng, 9000),
    ]
    scored_df = score_texts(documents(spark, texts), model)
    rows = sorted(scored_df.collect())
    assert "ReusedExchange" in get_physical_plan(scored_df)
    for text, row in zip(texts, rows, strict=True):
        counts = [
            token_counts[token] for token in [*words_of(text, lower=True), END_TOKEN]
        ]
        unigram = sum(
            math.log10((count + 1) / (token_counts.total() + len(token_counts) + 1))
            for count in counts
        )
        assert row[1:4] == (
            len(counts),
            np.count_nonzero(counts),
            pytest.approx(unigram),
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))

    # P(a b) / P(a) is P(b | a) times the ratio of the two words' end-of-text probabilities, so the probability of a
    # text of any length can be derived from those of texts with at most two words.
    probs = {text: 10**row.score for text, row in zip(texts, rows, strict=True)}
    word_probs = np.array([probs[word] for word in words])
    transitions = (
        np.array([[probs[f"{first} {second}"] for second in words] for first in words])
        / word_probs[:, None]
    )
    assert probs[""] + (
        word_probs @ np.linalg.inv(np.eye(len(words)) - transitions)
    ).sum() == pytest.approx(1, abs=1e-4)
    assert probs["one two"] > 100 * probs["two one"]


def test_hash_prefix_collisions_do_not_merge_contexts_or_words(spark):
    words = np.array([f"w{i}" for i in range(30_000)])
    hashes = hash_words(pa.array(words)).hashes
    closest_pair = np.argsort(hashes)[np.diff(np.sort(hashes)).argmin() :][:2]
    assert len(set(hashes[closest_pair] >> 40)) == 1
    word, colliding_word = words[closest_pair]
    train_texts = [f"red {word} apple"] * 50 + [
        f"blue {colliding_word} sky",
        "blue other sky",
    ]
    model = fit_language_model(documents(spark, train_texts), burn_in=0, samples=1)
    rows = sorted(
        score_texts(
            documents(spark, [f"red {colliding_word} apple", "red other apple"]), model
        ).collect()
    )
    assert rows[0].score == pytest.approx(rows[1].score)


def test_scores_across_buckets_match_formula_for_sampled_table_counts(
    spark, monkeypatch
):
    monkeypatch.setattr(buckets, "BYTES_PER_GROUP", 5_000)
    rng, priors = Random(0), Priors()
    texts = [generate_text(rng, 40) for _ in range(150)]
    model = fit_language_model(documents(spark, texts[:120]), burn_in=1, samples=1)
    cells = sorted(model.counts.collect())

    def unpack_part(name):
        return np.hstack([unpack_arrays(row.cell) for row in cells if row.part == name])

    def get_bigrams(text):
        return pairwise([0, *(hash_words(pa.array([text])).hashes >> 2).tolist(), 0])

    bigram_counts = Counter(
        bigram for text in texts[:120] for bigram in get_bigrams(text)
    )
    repeated = [bigram for bigram in bigram_counts if bigram_counts[bigram] > 1]
    repeated.sort(
        key=lambda bigram: (int(mix64(np.array(bigram))[0]) + bigram[1]) & KEY_MASK
    )
    tables = Counter(bigram_counts.keys()) + Counter(
        dict(zip(repeated, unpack_part("further")[0], strict=True))
    )
    context_counts, context_tables = (
        Counter(context for context, _ in counts.elements())
        for counts in (bigram_counts, tables)
    )
    word_tables = Counter(word for _, word in tables.elements())
    parent_tables = Counter(
        dict(zip(sorted(context_counts), unpack_part("tables 0")[2], strict=True))
    )
    assert model.buckets > 3 and tables.total() > len(tables)

    def compute_probability(context, word):
        base_mass = (
            priors.parent_strength + priors.parent_discount * parent_tables.total()
        ) / (len(context_counts) + 1)
        parent_prob = (
            word_tables[word] - priors.parent_discount * parent_tables[word] + base_mass
        )
        parent_prob /= priors.parent_strength + tables.total()
        discounted_count = (
            bigram_counts[context, word] - priors.discount * tables[context, word]
        )
        backoff_weight = priors.strength + priors.discount * context_tables[context]
        return (discounted_count + backoff_weight * parent_prob) / (
            priors.strength + context_counts[context]
        )

    expected = [
        sum(math.log10(compute_probability(*bigram)) for bigram in get_bigrams(text))
        for text in texts[100:]
    ]
    rows = sorted(score_texts(documents(spark, texts[100:]), model).collect())
    assert [row.score for row in rows] == pytest.approx(expected)


def test_fitting_leaves_only_the_model_on_disk(spark):
    shared_dir = Path(urlparse(shared_folder(spark)).path)
    existing_files = set(shared_dir.rglob("*.parquet"))
    model = fit_language_model(
        documents(spark, ["one two one two"] * 3), burn_in=1, samples=1
    )
    new_files = set(shared_dir.rglob("*.parquet")) - existing_files
    assert new_files == {
        Path(urlparse(file).path) for file in model.counts.inputFiles()
    }
    assert len({file.parent for file in new_files}) == 1


def test_handles_empty_input_and_null_or_duplicate_ids(spark):
    model = fit_language_model(documents(spark, []), burn_in=0, samples=1)
    scored_df = score_texts(documents(spark, ["a b", None, None], [None, 3, 3]), model)
    assert_same_rows(
        scored_df, [(None, 3, 0, 0.0, 0.0, 1.0), *[(3, 1, 0, 0.0, 0.0, 1.0)] * 2]
    )
    assert collect_rows(score_texts(documents(spark, []), model)) == []


def test_job_outperforms_unigram_baseline_on_held_out_text(spark, medium_dir):
    rows = jobs.score_by_language_model(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
