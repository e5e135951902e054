"""Shared training utilities for the learned operators: bounded sampling, an optimizer and calibration targets."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.tasks import select_id_and_text

# Labelled examples are split into this many folds; one is held out from training for calibration.
CALIBRATION_FOLDS = 5


def sample_by_hash(df: DataFrame, key_col: str, most: int, seed: int) -> pa.Table:
    """Return up to ``most`` rows with the lowest key hashes, in hash order, regardless of partitioning."""
    hash_rank = F.xxhash64(F.lit(seed), key_col) / 2.0**64 + 0.5
    candidates = df.where(hash_rank <= (2 * most + 100) / max(df.count(), 1))
    return candidates.orderBy(hash_rank, key_col).limit(most).toArrow()


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, most: int, seed: int
) -> DataFrame:
    """Sample up to ``most`` distinct labelled documents, returning ``doc_id``, ``text``, ``label`` and ``held_back``.

    Labels other than 0 and 1, labels without a matching document, and ids with conflicting labels are excluded.
    """
    typed_labels = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col(label_col).cast("int").alias("label"),
    )
    mean_labels = (
        typed_labels.where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    texts = select_id_and_text(docs)
    valid_labels = mean_labels.where(F.col("label").isin(0, 1)).join(
        texts.groupBy("doc_id").count(), "doc_id"
    )
    sample = sample_by_hash(valid_labels, "doc_id", most, seed)
    sampled_labels = docs.sparkSession.createDataFrame(sample, valid_labels.schema)
    examples = texts.join(F.broadcast(sampled_labels), "doc_id").select(
        "doc_id", "label", "text"
    )
    if (sample["count"].to_numpy() > 1).any():
        examples = examples.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    fold = F.pmod(F.xxhash64(F.lit(~seed), "doc_id"), F.lit(CALIBRATION_FOLDS))
    return examples.withColumn("held_back", fold == 0)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def smooth_labels(labels: np.ndarray) -> np.ndarray:
    """Return Platt scaling targets, which prevent overconfidence on small, perfectly classified samples."""
    n_positive = labels.sum()
    return np.where(
        labels > 0,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )


class Adam:
    """Adam with decoupled weight decay (AdamW) and linear learning rate decay to zero. Updates ``weights`` in place."""

    def __init__(
        self, weights: Mapping[str, np.ndarray], rate: float, decay: float, steps: int
    ):
        self.weights = weights
        self.rate = rate
        self.decay = decay
        self.steps = steps
        self.done = 0
        self.moments = {
            name: (np.zeros_like(values), np.zeros_like(values))
            for name, values in weights.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        learning_rate = self.rate * (1 - self.done / self.steps)
        self.done += 1
        for name, gradient in gradients.items():
            weights, (first_moment, second_moment) = (
                self.weights[name],
                self.moments[name],
            )
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**self.done)
                / (np.sqrt(second_moment / (1 - 0.99**self.done)) + 1e-8)
            )
            weights -= learning_rate * (update + self.decay * weights)
