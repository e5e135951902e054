"""Line-level deduplication across documents, using only Spark's built-in functions.

Only hashes and positions are sorted. The result is one run-length encoded keep/drop bitmap per document, which can be
persisted and applied to the texts later.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.tasks import select_id_and_text, stored
from fleetlake.llm.words import WHITESPACE
from fleetlake.operators.relational import lookup

HASH_COLUMNS = ("hash_high", "hash_low")


def build_keep_bitmaps(
    docs: DataFrame,
    min_documents: int = 10,
    keep_first: bool = True,
    min_length: int = 1,
) -> DataFrame:
    """Build a bitmap of the lines to keep in each document.

    A line's deduplication key is the line trimmed of ASCII whitespace, with A to Z lowercased; keys are compared by a
    128-bit hash. A line is dropped if its key has at least ``min_length`` code points and occurs in at least
    ``min_documents`` documents. With ``keep_first``, the first occurrence by ``doc_id`` and position is kept.

    Returns one row per distinct id and text: ``doc_id``, ``text_hash``, ``n_lines``, ``n_dropped`` and ``keep_runs``,
    the lengths of the alternating runs of kept and dropped lines, starting with a kept run.

    A null or empty text counts as one empty line. Rows sharing an id count as one document, as do all rows with a
    null id, which sorts first. Other columns are ignored.
    """
    lines = stored(_hash_lines(docs, min_length))
    eligible_lines = lines.where("long_enough")
    occurrence = F.struct("doc_id", "position", "text_hash")

    # Range-partition by hash and document to avoid skew when a line occurs in every document.
    sorted_lines = eligible_lines.repartitionByRange(
        *HASH_COLUMNS, "doc_id"
    ).sortWithinPartitions(*HASH_COLUMNS, "doc_id", "position", "text_hash")
    key_doc_window = Window.partitionBy(*HASH_COLUMNS, "doc_id").orderBy(
        "position", "text_hash"
    )
    first_per_doc = sorted_lines.withColumn(
        "is_first", F.lag("position").over(key_doc_window).isNull()
    ).where("is_first")
    key_stats = first_per_doc.groupBy(*HASH_COLUMNS).agg(
        F.count("*").alias("documents"), F.min(occurrence).alias("first")
    )
    dropped_lines = lookup(
        eligible_lines,
        stored(key_stats.where(F.col("documents") >= min_documents)),
        HASH_COLUMNS,
    )
    if keep_first:
        dropped_lines = dropped_lines.where(occurrence != F.col("first"))

    doc_cols = "doc_id", "text_hash", "n_lines"
    all_docs = lines.where(F.col("position") == 0).select(
        *doc_cols, F.lit(None).alias("position")
    )
    grouped = all_docs.union(dropped_lines.select(*doc_cols, "position")).groupBy(
        *doc_cols
    )
    return grouped.agg(F.collect_set("position").alias("dropped")).select(
        *doc_cols,
        F.size("dropped").cast("long").alias("n_dropped"),
        _encode_run_lengths(F.col("dropped"), F.col("n_lines").cast("int")).alias(
            "keep_runs"
        ),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove the dropped lines from ``text``, and add or overwrite ``n_lines`` and ``n_dropped``.

    All rows are preserved. A text with no dropped lines or no bitmap is unchanged, even if null. A text whose lines
    are all dropped becomes an empty string.
    """
    bitmaps_with_drops = bitmaps.where(F.col("n_dropped") > 0).select(
        F.struct("*").alias("cut")
    )
    doc_structs = docs.select(F.struct("*").alias("row"))
    text = F.col("row.text").cast("string")
    join_condition = F.col("row.doc_id").eqNullSafe(F.col("cut.doc_id")) & (
        F.xxhash64(text) == F.col("cut.text_hash")
    )
    keep_mask = F.flatten(
        F.transform(
            "cut.keep_runs",
            lambda length, index: F.array_repeat(index % 2 == 0, length),
        )
    )
    filtered_text = F.array_join(
        F.zip_with(
            _split_lines(text), keep_mask, lambda line, keep: F.when(keep, line)
        ),
        "\n",
    )
    result = (
        F.col("row")
        .withField("text", F.when(F.col("cut").isNull(), text).otherwise(filtered_text))
        .withField("n_lines", F.coalesce("cut.n_lines", F.size(_split_lines(text))))
        .withField("n_dropped", F.coalesce("cut.n_dropped", F.lit(0)))
    )
    return (
        doc_structs.join(bitmaps_with_drops, join_condition, "left")
        .select(result.alias("row"))
        .select("row.*")
    )


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _lower_ascii(text: Column) -> Column:
    """Lowercase A to Z only. ``lower`` is much faster than ``translate``, but is safe only for all-ASCII text."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    doc_cols = "doc_id", "text_hash", "n_lines"
    with_lines = select_id_and_text(docs).withColumns(
        {"text_hash": F.xxhash64("text"), "lines": _split_lines(F.col("text"))}
    )
    with_counts = with_lines.withColumn("n_lines", F.size("lines").cast("long"))
    # posexplode_outer stops Spark from splitting each text again to filter out empty arrays, which never occur here.
    lines = with_counts.select(
        *doc_cols, F.posexplode_outer("lines").alias("position", "line")
    )
    trimmed_lines = lines.withColumn("line", F.btrim("line", F.lit(WHITESPACE)))
    return trimmed_lines.withColumn("key", _lower_ascii(F.col("line"))).select(
        *doc_cols,
        "position",
        (F.length("key") >= min_length).alias("long_enough"),
        *(
            F.xxhash64(F.lit(hash_col), "key").alias(hash_col)
            for hash_col in HASH_COLUMNS
        ),
    )


def _encode_run_lengths(drop_positions: Column, line_count: Column) -> Column:
    next_positions = F.transform(drop_positions, lambda position: position + 1)
    boundaries = F.sort_array(
        F.concat(
            F.array_except(drop_positions, next_positions),
            F.array_except(next_positions, drop_positions),
        )
    )
    return F.zip_with(
        F.array_append(boundaries, line_count),
        F.array_prepend(boundaries, 0),
        lambda end, start: end - start,
    )
