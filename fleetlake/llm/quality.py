"""A quality classifier: a two-layer network over random-indexing word vectors pooled per document.

Random indexing (Kanerva, Kristoferson and Holst, 2000) gives every word a sparse random index vector, and represents
a word as the sum of its neighbours' index vectors over the whole corpus. Each word has two embeddings here: one for
its hash bucket, and one for its shape (leading capitals, length and last character), which generalizes to unseen words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.arrays import sum_segments
from fleetlake.llm.learning import (
    Adam,
    sample_labelled_examples,
    sigmoid,
    smooth_labels,
)
from fleetlake.llm.tasks import (
    Columns,
    select_id_and_text,
    map_chunks,
    sum_over_tasks,
    with_text_metrics,
)
from fleetlake.llm.words import HashedWords, iter_chunk_slices, hash_words

EMBEDDING_DIM = 48
WORD_BUCKETS = 1 << 15
CASES, LENGTH_CLASSES, ENDINGS = 3, 4, 128
NUM_EMBEDDINGS = WORD_BUCKETS + CASES * LENGTH_CLASSES * ENDINGS
NUM_FEATURES = 2 * (EMBEDDING_DIM + 2) + 1

IS_CAPITAL = np.array([bytes([byte]).isupper() for byte in range(256)], np.uint8)

# Indexed by a word's last byte: ASCII symbols map to themselves, digits to "0", and everything else to "a".
ENDING_CLASS_BY_BYTE = np.array(
    [
        ord("a" if char > "~" or char.isalpha() else "0" if char.isdigit() else char)
        for char in map(chr, range(256))
    ]
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier with a fixed size of about 7 MB."""

    vectors: np.ndarray
    weights: dict[str, np.ndarray]
    temperature: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            _forward(self.weights, _pool_features(texts, self.vectors))[1]
            / self.temperature
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 20_000,
    hidden: int = 32,
    steps: int = 2000,
    seed: int = 0,
) -> QualityModel:
    """Fit word vectors on all ``docs``, then train the network on at most ``max_examples`` labelled documents.

    A fifth of the examples is held out for temperature scaling. Null labels and IDs with conflicting labels are
    ignored. With no examples, every score is 0.5.
    """
    vectors = fit_word_vectors(docs, seed)

    def extract_features(chunk: pa.RecordBatch) -> Columns:
        features = [row.tobytes() for row in _pool_features(chunk["text"], vectors)]
        return {
            "features": features,
            **{name: chunk[name] for name in ("doc_id", "label", "held_back")},
        }

    schema = "doc_id long, label double, held_back boolean, features binary"
    examples = map_chunks(
        sample_labelled_examples(docs, labels, label, max_examples, seed),
        extract_features,
        schema,
    )
    sample = examples.toArrow().sort_by("doc_id")
    features = np.frombuffer(
        b"".join(sample["features"].to_pylist()), np.float32
    ).reshape(-1, NUM_FEATURES)
    targets = sample["label"].to_numpy()
    is_holdout = sample["held_back"].to_numpy()
    weights = _train(features[~is_holdout], targets[~is_holdout], hidden, steps, seed)
    return QualityModel(
        vectors,
        weights,
        _fit_temperature(
            _forward(weights, features[is_holdout])[1], targets[is_holdout]
        ),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted``, overwriting existing columns with those names.

    Each row is scored independently on its full ``text``. Null text is treated as empty.
    """
    scored = with_text_metrics(
        docs,
        "text",
        lambda texts: {"score": model.probabilities(texts)},
        "score double",
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def fit_word_vectors(docs: DataFrame, seed: int = 0) -> np.ndarray:
    """Return a unit vector per key, blending the normalized sum of its neighbours' index vectors with its own."""
    rng = np.random.default_rng(seed)
    positive_dims = rng.integers(EMBEDDING_DIM, size=NUM_EMBEDDINGS)
    negative_dims = (
        positive_dims + rng.integers(1, EMBEDDING_DIM, size=NUM_EMBEDDINGS)
    ) % EMBEDDING_DIM

    def accumulate_neighbours(batch: pa.RecordBatch, sums: np.ndarray) -> None:
        for chunk in iter_chunk_slices(batch["text"]):
            words = hash_words(batch["text"][chunk])
            same_doc = np.diff(words.owners) == 0
            for keys in _get_embedding_indices(words):
                left_keys = keys[:-1][same_doc]
                right_keys = keys[1:][same_doc]
                for row_offsets, neighbours in (
                    (left_keys * EMBEDDING_DIM, right_keys),
                    (right_keys * EMBEDDING_DIM, left_keys),
                ):
                    np.add.at(sums, row_offsets + positive_dims[neighbours], 1)
                    np.add.at(sums, row_offsets + negative_dims[neighbours], -1)

    sums = sum_over_tasks(
        select_id_and_text(docs).select("text"),
        accumulate_neighbours,
        (NUM_EMBEDDINGS * EMBEDDING_DIM,),
    )
    vectors = _l2_normalize(sums.reshape(NUM_EMBEDDINGS, EMBEDDING_DIM))
    vectors[np.arange(NUM_EMBEDDINGS), positive_dims] += 0.5
    vectors[np.arange(NUM_EMBEDDINGS), negative_dims] -= 0.5
    return _l2_normalize(vectors).astype(np.float32)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1e-9)


def _get_embedding_indices(words: HashedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding indices of each word's hash bucket and shape."""
    capitals = (
        IS_CAPITAL[words.data[words.starts]] + IS_CAPITAL[words.data[1:][words.starts]]
    )
    length_class = np.minimum(words.lengths // 3, LENGTH_CLASSES - 1)
    ending_class = ENDING_CLASS_BY_BYTE[words.data[words.starts + words.lengths - 1]]
    shape_indices = (
        WORD_BUCKETS
        + (capitals * LENGTH_CLASSES + length_class) * ENDINGS
        + ending_class
    )
    return words.hashes.view(np.int64) & WORD_BUCKETS - 1, shape_indices


def _pool_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return each text's log word count and, per embedding type, the mean, variance and consecutive repeat rate."""
    words = hash_words(texts)
    features = [np.log1p(words.counts)]
    counts = words.counts.clip(min=1)
    for keys in _get_embedding_indices(words):
        sums = [
            _sum_vectors(vectors, doc_keys)
            for doc_keys in np.split(keys, words.offsets[1:-1])
        ]
        means = np.array(sums) / counts[:, None]
        is_repeat = np.diff(keys, prepend=-1, append=-1) == 0
        is_repeat[words.offsets] = False
        features += [
            means,
            (words.counts > 0) - (means**2).sum(axis=1),
            sum_segments(is_repeat, words.offsets) / counts,
        ]
    return np.column_stack(features).astype(np.float32)


def _sum_vectors(vectors: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Sum the vectors for ``keys``. Very long texts are counted by key first, bounding memory by the size of ``vectors``."""
    if len(keys) > NUM_EMBEDDINGS:
        return np.bincount(keys, minlength=NUM_EMBEDDINGS) @ vectors
    return np.ones(len(keys), np.float32) @ vectors.take(keys, axis=0)


def _forward(
    weights: dict[str, np.ndarray], features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(features @ weights["first"] + weights["first_bias"], 0)
    return hidden, hidden @ weights["second"] + weights["second_bias"]


def _train(
    features: np.ndarray, targets: np.ndarray, hidden: int, steps: int, seed: int
) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    weights = {
        "first": rng.standard_normal((NUM_FEATURES, hidden)) / NUM_FEATURES,
        "first_bias": np.zeros(hidden),
        "second": np.zeros(hidden),
        "second_bias": np.zeros(1),
    }
    if not len(targets):
        return weights
    mean = features.mean(axis=0, dtype=float)
    scale = features.std(axis=0, dtype=float) + 0.05
    standardized = (features - mean) / scale
    optimizer = Adam(weights, rate=0.005, decay=0.5, steps=steps)
    for batch in rng.integers(len(targets), size=(steps, 128)):
        activations, logits = _forward(weights, standardized[batch])
        d_logits = (sigmoid(logits) - targets[batch]) / len(batch)
        d_hidden = np.outer(d_logits, weights["second"]) * (activations > 0)
        first_layer_grads = {
            "first": standardized[batch].T @ d_hidden,
            "first_bias": d_hidden.sum(axis=0),
        }
        optimizer.step(
            {
                **first_layer_grads,
                "second": d_logits @ activations,
                "second_bias": d_logits.sum(),
            }
        )
    weights["first"] /= scale[:, None]
    weights["first_bias"] -= mean @ weights["first"]
    return weights


def _fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimizes holdout cross-entropy. Return 1 unless both classes are present."""
    if len(np.unique(labels)) < 2:
        return 1.0
    temperatures = np.geomspace(1 / 16, 16, 161)
    scaled = logits / temperatures[:, None]
    return float(
        temperatures[
            np.argmin(
                (np.logaddexp(0, scaled) - smooth_labels(labels) * scaled).sum(axis=1)
            )
        ]
    )
