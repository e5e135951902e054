"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the table directory. All stages except the
last preserve their input columns, regardless of column names. Empty input produces empty output, and null text is
treated as an empty string.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.jaccard import drop_near_duplicates
from fleetlake.llm.jobs import TARGET_WEIGHTS, packed_pieces, read_table, with_domain
from fleetlake.llm.lines import apply_bitmaps, build_keep_bitmaps
from fleetlake.llm.mixing import mix_sources
from fleetlake.llm.quality import fit_quality, score_quality
from fleetlake.llm.tasks import stored
from fleetlake.llm.words import WORD_PATTERN

# Word budget for source mixing, as a fraction of the cleaned corpus.
MIX_BUDGET_FRACTION = 0.8


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table. Keep all if none are labelled."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return (
        score_quality(_select_with_row_struct(docs, "text"), model)
        .where(F.col("predicted") == 1)
        .select("whole.*")
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines that appear in at least ten documents, keeping the first occurrence.

    Documents that lose all their words as a result are dropped.
    """
    wrapped_docs = _select_with_row_struct(docs, "doc_id", "text").withColumn(
        "whole", F.col("whole").withField("text", F.lit(""))
    )
    cleaned_docs = apply_bitmaps(
        wrapped_docs, build_keep_bitmaps(docs, min_documents=10)
    )
    is_unchanged = F.col("n_dropped") == 0
    char_count = F.when(is_unchanged, F.col("whole.n_chars")).otherwise(
        F.length("text")
    )
    updated_row = (
        F.col("whole").withField("text", F.col("text")).withField("n_chars", char_count)
    )
    return (
        cleaned_docs.where(is_unchanged | F.col("text").rlike(WORD_PATTERN))
        .select(updated_row.alias("whole"))
        .select("whole.*")
    )


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the lowest ID in each cluster.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8. Duplicate rows
    are kept once. Rows with no ID or no words are always kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample towards the target weights without replacement. A null language or source forms its own group."""
    docs_with_domain = with_domain(
        _select_with_row_struct(docs, "doc_id", "text", "lang", "source")
    )
    return mix_sources(
        docs_with_domain, TARGET_WEIGHTS, share=MIX_BUDGET_FRACTION
    ).select("whole.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 2,048-token sequences. Return one row per chunk, with its IDs."""
    return packed_pieces(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_shared_lines),
    ("jaccard_near_duplicates", keep_one_of_similar),
    ("source_mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's output is written to shared storage and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _select_with_row_struct(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``required_cols`` plus the full row as a ``whole`` struct, so operator columns cannot overwrite it."""
    return docs.select(*required_cols, F.struct("*").alias("whole"))
