"""Jobs that run each operator on a full table with production settings, given a SparkSession and a data directory."""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.compression import (
    METRICS_SCHEMA,
    fit_ratio_bands,
    evaluate_compression_rules,
)
from fleetlake.llm.extraction import extract_main_text, fit_labeller
from fleetlake.llm.forest import cluster_similar_vectors
from fleetlake.llm.jaccard import similar_documents
from fleetlake.llm.lines import apply_bitmaps, build_keep_bitmaps
from fleetlake.llm.mixing import mix_sources
from fleetlake.llm.packing import pack_examples
from fleetlake.llm.pitman_yor import fit_language_model, score_texts
from fleetlake.llm.quality import fit_quality, score_quality
from fleetlake.llm.tasks import ddl_to_arrow_schema, select_id_and_text
from fleetlake.llm.toxicity import fit_toxicity, score_toxicity

TOKENIZER, END_ID = "word_bpe_49k.json", 1

# The training mixture. Unlisted sources default to the "web" domain.
SOURCES_BY_DOMAIN = {
    "wiki": ("src1", "src2"),
    "books": ("src3", "src4", "src5"),
    "news": ("src6", "src7", "src8"),
}
TARGET_WEIGHTS = {
    "domain": {"web": 0.45, "books": 0.2, "news": 0.2, "wiki": 0.15},
    "lang": {"en": 8, "de": 3, "fr": 3, "es": 2},
    "source": {"src0": 2},
}

SIMILAR_DOCUMENTS_SQL = (
    files(__package__)
    .joinpath("sql", "similar_documents.sql")
    .read_text(encoding="utf-8")
)
SHARED_LINES_SQL = (
    files(__package__).joinpath("sql", "shared_lines.sql").read_text(encoding="utf-8")
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a row is in the held-out ``fold``, by the CRC32 of its id. Null ids are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(True)
    )


def with_domain(docs: DataFrame) -> DataFrame:
    """Add a ``domain`` column derived from each document's ``source``."""
    domain_cases = (
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in SOURCES_BY_DOMAIN.items()
    )
    return docs.withColumn("domain", F.coalesce(*domain_cases, F.lit("web")))


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece with its token ids and their checksum."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    pieces = pack_examples(docs, tokenizer_file, END_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of every document's tokens within packed 2,048-token sequences."""
    return packed_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    return similar_documents(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_labeller(pages)).select(
        "page_id", "url", "text", "n_chars"
    )


def apply_compression_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute compression metrics and flag documents that are short, repetitive or compression-ratio outliers."""
    docs = read_table(spark, data_dir, "documents")
    return evaluate_compression_rules(docs, fit_ratio_bands(docs)).select(
        "doc_id", *ddl_to_arrow_schema(METRICS_SCHEMA).names
    )


def score_by_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    model = fit_language_model(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def deduplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label vectors with cosine similarity of at least 0.98, marking each cluster's minimum id as kept."""
    return cluster_similar_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the target weights at the same total word count, using each document at most twice."""
    return mix_sources(
        with_domain(read_table(spark, data_dir, "documents")),
        TARGET_WEIGHTS,
        max_epochs=2,
    )


def drop_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that appear in at least ten documents and return a checksum of each document's remaining text."""
    docs = select_id_and_text(read_table(spark, data_dir, "documents"))
    cleaned = apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_documents=10, keep_first=False)
    )
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def classify_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a classifier trained on four of five label folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    scored = score_toxicity(
        docs, fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    )
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "terms", "evidence"
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality with a classifier trained on two of three label folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    scored = score_quality(
        docs, fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out))
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
