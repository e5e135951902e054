"""Test recovery when an executor's shuffle output is lost. Recomputed tasks must be consistent with those not rerun."""

from random import Random

import pytest
from pyspark.sql import functions as F

from fleetlake.llm import buckets, jobs
from fleetlake.llm.pitman_yor import fit_language_model, score_texts
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, generate_text


@pytest.fixture
def unsteady(spark, spread_out):
    """Return documents whose row order changes each time a partition is computed, as it does after a shuffle."""
    rng = Random(0)
    docs = documents(
        spark, [generate_text(rng, rng.choice([30, 60, 90])) for _ in range(300)]
    )
    return docs.sortWithinPartitions(
        F.reflect(F.lit("java.lang.Math"), F.lit("random"))
    )


def test_scores_are_unchanged_after_recomputing_lost_shuffle_output(
    spark, unsteady, monkeypatch
):
    monkeypatch.setattr(buckets, "BYTES_PER_GROUP", 10_000)
    scored_df = score_texts(
        unsteady, fit_language_model(unsteady, burn_in=0, samples=1)
    )
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = jvm_context.env().mapOutputTracker()
    start_shuffle_id = jvm_context.newShuffleId()
    expected = scored_df.collect()

    shuffle_ids = filter(
        tracker.containsShuffle, range(start_shuffle_id, jvm_context.newShuffleId())
    )
    (lost_shuffle_id,) = (
        shuffle_id
        for shuffle_id in shuffle_ids
        if tracker.getNumAvailableOutputs(shuffle_id) == 3
    )
    tracker.unregisterAllMapAndMergeOutput(lost_shuffle_id)
    assert tracker.getNumAvailableOutputs(lost_shuffle_id) == 0
    assert_same_rows(scored_df.collect(), expected)
    assert tracker.getNumAvailableOutputs(lost_shuffle_id) == 3


def test_packing_is_deterministic_when_partition_is_recomputed(unsteady):
    assert unsteady.select("doc_id").collect() != unsteady.select("doc_id").collect()
    assert_same_rows(jobs.packed_pieces(unsteady), jobs.packed_pieces(unsteady))
