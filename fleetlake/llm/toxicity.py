"""k-nearest-neighbour toxicity classifier using exact TF-IDF cosine similarity.

A few words can make a long text toxic, so neighbours found over the full vocabulary would only share its topic. As
is usual for kNN text classifiers (Yang and Pedersen, ICML 1997), feature selection is therefore supervised: it keeps
every term that occurs mostly in toxic examples, with a strength derived from its likelihood ratio. A term is a
lower-cased word stripped of surrounding punctuation, or its stem. Vectors with a full-strength term also get a final
word-count feature, so a long text with one incidental term is far from a short text dominated by it.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.arrays import run_length_encode
from fleetlake.llm.block_max import BlockMaxIndex, SparseVector
from fleetlake.llm.learning import sample_labelled_examples, sigmoid, smooth_labels
from fleetlake.llm.tasks import (
    Columns,
    select_id_and_text,
    map_chunks,
    stored,
    sum_over_tasks,
    with_text_metrics,
)
from fleetlake.llm.words import (
    EncodedWords,
    iter_chunk_slices,
    hash_words,
    hash_shingles,
    split_words,
)

PUNCTUATION = string.punctuation + "¡¿«»‹›‘’‚“”„…–—"

# Longer words are also counted under their prefixes of these lengths, so inflected forms share a stem.
STEM_LENGTHS = (4, 6)

# Term selection down-weights longer examples in proportion to their length, as they contain many terms by chance.
FULL_WEIGHT_WORDS = 256

# A vote is weighted by cosine similarity to this power. The prior has the weight of one neighbour at similarity 0.5.
VOTE_POWER = 4
PRIOR_WEIGHT = 0.5**VOTE_POWER

SCORES_SCHEMA = "score double, terms array<string>, evidence array<struct<doc_id: long, cosine: double, toxic_share: double>>"


class ExampleStats(NamedTuple):
    """The minimum document id, document count and toxic fraction for each distinct vector."""

    doc_ids: np.ndarray
    copies: np.ndarray
    shares: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted kNN toxicity model. Its size is bounded by the text of the ``max_examples`` it was fitted on.

    ``scalings`` holds one (slope, intercept) pair for texts with only weak terms, and one for texts with a
    full-strength term.
    """

    terms: pa.Array
    strengths: np.ndarray
    rarity: np.ndarray
    index: BlockMaxIndex
    examples: ExampleStats
    neighbours: int
    prior: float
    scalings: tuple[tuple[float, float], ...] = ((1.0, 0.0), (1.0, 0.0))

    def vote(self, vector: SparseVector) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the weighted vote's log-odds, neighbour indices and cosines. Duplicate examples count towards k."""
        nearest, cosines = self.index.nearest(vector, self.neighbours)
        counts = np.diff(
            np.minimum(np.cumsum(self.examples.copies[nearest]), self.neighbours),
            prepend=0,
        )
        weights = counts * cosines**VOTE_POWER
        toxic_sum = weights @ self.examples.shares[nearest] + PRIOR_WEIGHT * self.prior
        return (
            np.log(toxic_sum / (weights.sum() + PRIOR_WEIGHT - toxic_sum)),
            nearest[counts > 0],
            cosines[counts > 0],
        )

    def judge(self, texts: pa.Array) -> Columns:
        vectors, inverse = _deduplicate_vectors(
            _build_tfidf_vectors(texts, self.terms, self.strengths, self.rarity)
        )
        votes = [self.vote(vector) for vector in vectors]
        vocabulary = self.terms.to_numpy(zero_copy_only=False)
        terms = [
            list(vocabulary[vector.terms[vector.terms < len(vocabulary)]])
            for vector in vectors
        ]
        evidence = [
            list(
                zip(
                    self.examples.doc_ids[nearest],
                    cosines,
                    self.examples.shares[nearest],
                    strict=True,
                )
            )
            for _, nearest, cosines in votes
        ]
        slopes, intercepts = np.array(self.scalings)[
            _has_full_strength_term(vectors, self.terms).astype(int)
        ].T
        calibrated = sigmoid(
            slopes * np.array([log_odds for log_odds, _, _ in votes]) + intercepts
        )
        scores = np.where(
            [len(nearest) > 0 for nearest in evidence], calibrated, self.prior
        )
        return {
            "score": scores[inverse],
            "terms": [terms[i] for i in inverse],
            "evidence": [evidence[i] for i in inverse],
        }


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    neighbours: int = 9,
    max_examples: int = 30_000,
    full_evidence: float = 10.0,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` labelled ``docs``. Document frequencies use all ``docs``.

    A term is selected if most examples containing it are toxic, with no minimum count. Its strength grows with the
    square of its log-likelihood ratio against the base rate, and saturates at ``full_evidence``. Near-duplicate
    examples count once. A fifth of the examples is held out to calibrate the votes by Platt scaling. Texts with only
    weak terms are calibrated separately, as they often match toxic examples by chance. Null labels and ids with
    conflicting labels are ignored. With no examples, every score is 0.5.
    """
    examples = _deduplicate_examples(
        stored(sample_labelled_examples(docs, labels, label, max_examples, seed))
    )
    terms, strengths = _select_toxic_terms(
        examples.where(~F.col("held_back")), full_evidence
    )
    idf = _compute_idf(docs, terms)

    def vectorize(chunk: pa.RecordBatch) -> Columns:
        term_ids, weights = zip(
            *_build_tfidf_vectors(chunk["text"], terms, strengths, idf), strict=True
        )
        return {
            "terms": term_ids,
            "weights": weights,
            **{name: chunk[name] for name in ("doc_id", "label", "held_back")},
        }

    ddl = "doc_id long, label double, held_back boolean, terms array<long>, weights array<double>"
    sample = map_chunks(examples, vectorize, ddl).toArrow().sort_by("doc_id")
    has_terms = pc.list_value_length(pc.field("terms")) > 0
    train = sample.filter(~pc.field("held_back"))
    holdout = sample.filter(pc.field("held_back") & has_terms)
    vectors, inverse = _deduplicate_vectors(_table_to_vectors(train))
    y_train = train["label"].to_numpy()
    counts = np.bincount(inverse)
    doc_ids = train["doc_id"].to_numpy()[np.unique(inverse, return_index=True)[1]]
    # Rare words in toxic training examples become weak terms, so using only term-free examples would understate
    # the prior.
    prior_labels = sample["label"].to_numpy()[
        ~_has_full_strength_term(_table_to_vectors(sample), terms)
    ]
    index = BlockMaxIndex(vectors, len(idf))
    stats = ExampleStats(doc_ids, counts, np.bincount(inverse, y_train) / counts)
    prior = (prior_labels.sum() + 1) / (len(prior_labels) + 2)
    model = ToxicityModel(terms, strengths, idf, index, stats, neighbours, prior)

    vectors, inverse = _deduplicate_vectors(_table_to_vectors(holdout))
    log_odds = np.array([model.vote(vector)[0] for vector in vectors])[inverse]
    is_strong = _has_full_strength_term(vectors, terms)[inverse]
    y_holdout = holdout["label"].to_numpy()
    return replace(
        model,
        scalings=tuple(
            _fit_platt_scaling(log_odds[mask], y_holdout[mask])
            for mask in (~is_strong, is_strong)
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, ``predicted``, matched ``terms`` and ``evidence``, replacing existing columns with these names.

    ``evidence`` lists the neighbours that voted, nearest first. Every row is scored on its full ``text`` only. Texts
    with no matching terms, including null or empty ones, have no evidence and get the prior: the smoothed toxic rate
    of examples without a full-strength term.
    """
    scored_df = with_text_metrics(docs, "text", model.judge, SCORES_SCHEMA)
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one example per label and MinHash, so near-duplicates do not inflate the evidence, and add ``weight``."""

    def compute_sketches(texts: pa.Array) -> Columns:
        words = hash_words(texts)
        hashes, offsets = hash_shingles(words, 5)
        minhashes = [
            segment.min() if len(segment) else 0
            for segment in np.split(hashes.view(np.int64), offsets[1:-1])
        ]
        return {
            "sketch": minhashes,
            "weight": FULL_WEIGHT_WORDS / words.counts.clip(min=FULL_WEIGHT_WORDS),
        }

    sketched_df = with_text_metrics(
        examples, "text", compute_sketches, "sketch long, weight double"
    )
    deduped_df = sketched_df.groupBy("sketch", "label").agg(
        F.min(F.struct("doc_id", "weight")).alias("first")
    )
    return examples.join(F.broadcast(stored(deduped_df.select("first.*"))), "doc_id")


def _iter_word_forms(words: EncodedWords) -> Iterator[pa.Array]:
    """Yield the normalized vocabulary, then its stems for each stem length, with null where a word has no such form."""
    normalized = pc.utf8_lower(pc.utf8_trim(words.vocabulary, PUNCTUATION))
    lengths = pc.utf8_length(normalized)
    yield pc.if_else(pc.greater(lengths, 0), normalized, None)
    for stem_length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(normalized, 0, stem_length), "*", ""
        )
        yield pc.if_else(pc.greater(lengths, stem_length), stems, None)


def _count_terms(
    words: EncodedWords, form_term_ids: pa.Array, num_terms: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return term frequencies as (text index, term id, count) arrays, given the term id of each word form."""
    text_ids, pair_keys = words.owners, []
    for term_ids in np.split(
        form_term_ids.fill_null(-1).to_numpy(), 1 + len(STEM_LENGTHS)
    ):
        matches = np.flatnonzero((term_ids >= 0)[words.codes])
        pair_keys.append(text_ids[matches] * num_terms + term_ids[words.codes[matches]])
    unique_keys, counts = run_length_encode(np.sort(np.concatenate(pair_keys)))
    return *np.divmod(unique_keys, max(num_terms, 1)), counts


def _count_known_terms(
    words: EncodedWords, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return _count_terms(
        words, pc.index_in(pa.concat_arrays(_iter_word_forms(words)), terms), len(terms)
    )


def _select_toxic_terms(
    examples: DataFrame, full_evidence: float
) -> tuple[pa.Array, np.ndarray]:
    """Return the terms found mostly in toxic examples and their strengths, by descending log-likelihood ratio."""

    def count_weighted_docs(chunk: pa.RecordBatch) -> Columns:
        words = split_words(chunk["text"])
        forms = pa.concat_arrays(_iter_word_forms(words)).dictionary_encode()
        text_ids, term_ids, _ = _count_terms(
            words, forms.indices, len(forms.dictionary)
        )
        sums = {
            name: np.bincount(term_ids, chunk[name].to_numpy()[text_ids])
            for name in ("holders", "toxic")
        }
        return {"term": forms.dictionary, **sums}

    doc_freq = F.col("holders")
    toxic_freq = F.col("toxic")
    weight = F.col("weight")
    weighted_df = examples.select(
        "text", weight.alias("holders"), (weight * F.col("label")).alias("toxic")
    )
    total_weight, toxic_weight = (
        weighted_df.agg(F.sum(doc_freq), F.sum(toxic_freq)).fillna(0).first()
    )
    base_rate = (toxic_weight + 1) / (total_weight + 2)

    def llr_component(observed: Column, expected_rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / doc_freq / expected_rate)
        ).otherwise(0)

    partial_counts = map_chunks(
        weighted_df, count_weighted_docs, "term string, holders double, toxic double"
    )
    totals = partial_counts.groupBy("term").agg(
        F.sum(doc_freq).alias("holders"), F.sum(toxic_freq).alias("toxic")
    )
    llr = llr_component(toxic_freq, base_rate) + llr_component(
        doc_freq - toxic_freq, 1 - base_rate
    )
    selected = totals.where(toxic_freq / doc_freq > max(base_rate, 0.5)).select(
        "term", F.round(llr, 9).alias("evidence")
    )
    ranked = (
        selected.where("evidence > 0")
        .toArrow()
        .sort_by([("evidence", "descending"), ("term", "ascending")])
    )
    return (
        ranked["term"].combine_chunks(),
        (ranked["evidence"].to_numpy() / full_evidence).clip(max=1) ** 2,
    )


def _compute_idf(docs: DataFrame, terms: pa.Array) -> np.ndarray:
    """Return each term's IDF, followed by that of the word-count feature, which counts as present in every text."""

    def accumulate_doc_freqs(batch: pa.RecordBatch, doc_freqs: np.ndarray) -> None:
        doc_freqs[-1] += len(batch)
        for chunk in iter_chunk_slices(batch["text"]):
            np.add.at(
                doc_freqs,
                _count_known_terms(split_words(batch["text"][chunk]), terms)[1],
                1,
            )

    doc_freqs = sum_over_tasks(
        select_id_and_text(docs).select("text"), accumulate_doc_freqs, (len(terms) + 1,)
    )
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs))


def _build_tfidf_vectors(
    texts: pa.Array, terms: pa.Array, strengths: np.ndarray, idf: np.ndarray
) -> list[SparseVector]:
    """Build L2-normalized TF-IDF vectors with sublinear term frequency. A text with no terms gets an empty vector."""
    words = split_words(texts)
    text_ids, term_ids, counts = _count_known_terms(words, terms)
    strong_text_ids = run_length_encode(text_ids[strengths[term_ids] == 1])[0]
    ends = np.searchsorted(text_ids, strong_text_ids, "right")
    text_ids = np.insert(text_ids, ends, strong_text_ids)
    term_ids = np.insert(term_ids, ends, len(terms))
    counts = np.insert(counts, ends, words.counts[strong_text_ids])
    weights = (1 + np.log(counts)) * (idf * np.append(strengths, 1))[term_ids]
    weights /= np.sqrt(np.bincount(text_ids, weights**2))[text_ids]
    boundaries = np.searchsorted(text_ids, np.arange(1, len(texts)))
    return list(
        map(SparseVector, np.split(term_ids, boundaries), np.split(weights, boundaries))
    )


def _has_full_strength_term(vectors: list[SparseVector], terms: pa.Array) -> np.ndarray:
    """Return a mask of the vectors with a full-strength term. Only these end with the word-count feature."""
    return np.array([len(terms) in vector.terms[-1:] for vector in vectors], bool)


def _table_to_vectors(table: pa.Table) -> list[SparseVector]:
    return list(
        map(SparseVector, table["terms"].to_numpy(), table["weights"].to_numpy())
    )


def _deduplicate_vectors(
    vectors: list[SparseVector],
) -> tuple[list[SparseVector], np.ndarray]:
    """Return the distinct vectors, grouped by leading terms, and the inverse indices that map each input to them."""
    keys = [(vector.terms.tobytes(), vector.weights.tobytes()) for vector in vectors]
    vector_by_key = dict(zip(keys, vectors, strict=True))
    index_by_key = {key: i for i, key in enumerate(sorted(vector_by_key))}
    return [vector_by_key[key] for key in index_by_key], np.array(
        [index_by_key[key] for key in keys], np.int64
    )


def _fit_platt_scaling(log_odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept of a logistic fit to the labels, regularized towards the identity transform."""
    if len(np.unique(labels)) < 2:
        return 1.0, 0.0
    x = np.column_stack([log_odds, np.ones(len(log_odds))])
    y = smooth_labels(labels)
    identity = np.array([1.0, 0.0])
    # Use an upper bound on the Hessian of the logistic loss, so every step decreases the loss.
    inv_hessian_bound = np.linalg.inv(x.T @ x / 4 + np.eye(2))
    params = identity
    for _ in range(2000):
        params = params - inv_hessian_bound @ (
            x.T @ (sigmoid(x @ params) - y) + params - identity
        )
    return float(params[0]), float(params[1])
