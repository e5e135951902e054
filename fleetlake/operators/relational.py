"""Joins, unions and per-key aggregations."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.session import materialize, warn_if_skew_join_unconfigured

KEY_HASH_COLUMN = "_key_hash"
CANDIDATE_COLUMN = "_candidate"

# Maximum number of ranges summarizing a batch's keys, and maximum number of keys to broadcast (tens of megabytes).
KEY_RANGES = 16
MOST_BROADCAST_KEYS = 1_000_000

# Larger key sets use a single-hash Bloom filter of at most this many 64-bit words.
FILTER_WORDS = 1 << 20

# Approximate limit on rows per key in one task, and the sampling fraction used to detect keys that exceed it.
MAX_ROWS_PER_KEY = 100_000
SAMPLE_FRACTION = 0.001


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to a lookup ``table`` with unique keys.

    Spark broadcasts the table if its measured size is small. Otherwise adaptive query execution splits a hot key
    across tasks, but only if both sides are shuffled for this join alone: the key stays in one task when the
    join shares its partitioning with an upstream or downstream aggregation. Adding the key's hash to the join
    keys prevents that reuse without changing which rows match.
    """
    warn_if_skew_join_unconfigured(rows.sparkSession)
    keys = [on] if isinstance(on, str) else list(on)
    # Cast both sides to the same types, because equal numbers of different widths hash differently.
    key_hash = F.hash(
        *(
            F.col(field.name).try_cast(field.dataType)
            for field in rows.select(keys).schema
        )
    )
    joined_df = rows.withColumn(KEY_HASH_COLUMN, key_hash).join(
        table.withColumn(KEY_HASH_COLUMN, key_hash), [*keys, KEY_HASH_COLUMN], how
    )
    return joined_df.drop(KEY_HASH_COLUMN)


def known_in(rows: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key exists in ``table`` (a semi join). Duplicate keys in ``table`` never cause fan-out."""
    return lookup(rows, table.select(*keys).distinct(), keys, "left_semi")


def fits_broadcast(key_count: int) -> bool:
    """Return whether ``key_count`` is within the broadcast limit."""
    return key_count <= MOST_BROADCAST_KEYS


def null_safe_join_condition(keys: Sequence[str]) -> list[Column]:
    """Build a null-safe join condition on ``keys`` for DataFrames aliased ``old`` and ``new``."""
    return [F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in keys]


def filter_by_keys(
    rows: DataFrame, table: DataFrame, *keys: str, known: bool = True
) -> DataFrame:
    """Semi join (or anti join, if ``known=False``) ``rows`` against a ``table`` that contains most of their keys.

    If the table is too large to broadcast, only keys are shuffled to find the unmatched ones, which are broadcast
    instead. Full rows are shuffled only if both key sets are too large. Both inputs should be materialized.
    """
    join_type, inverse_join_type = (
        ("left_semi", "left_anti") if known else ("left_anti", "left_semi")
    )
    table_keys = table.select(*keys)
    if fits_broadcast(table_keys.count()):
        return rows.join(F.broadcast(table_keys), list(keys), join_type).select(
            rows.columns
        )
    unmatched_keys = materialize(
        rows.select(*keys)
        .distinct()
        .join(table_keys.distinct(), list(keys), "left_anti")
    )
    if fits_broadcast(unmatched_keys.count()):
        return rows.alias("old").join(
            F.broadcast(unmatched_keys.alias("new")),
            null_safe_join_condition(keys),
            inverse_join_type,
        )
    return lookup(rows, table_keys.distinct(), keys, join_type).select(rows.columns)


def flag_candidates(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], flag: str
) -> DataFrame:
    """Add a boolean ``flag`` column that is true for every key in ``table``, including nulls, without shuffling rows.

    Uses a Bloom filter whose false positive rate grows with the table size, so an exact join must follow. That join
    must also use the flag, or Spark reorders it ahead of the filter.
    """
    key_hash = F.xxhash64(
        *(
            F.col(field.name).try_cast(field.dataType)
            for field in rows.select(*keys).schema
        )
    )
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(FILTER_WORDS))
    bit_index = key_hash.bitwiseAND(63).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bloom_filter = table.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined_df = rows.join(
        F.broadcast(bloom_filter), word_index == F.col("_word"), "left"
    )
    return joined_df.withColumn(
        flag, F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    ).drop("_word", "_bits")


def touched_by(rows: DataFrame, batch: DataFrame, *keys: str) -> DataFrame:
    """Semi join ``rows`` to a materialized ``batch`` with a small share of their keys, shuffling few unmatched rows."""
    if fits_broadcast(batch.count()):
        return rows.join(
            F.broadcast(batch.select(*keys)), list(keys), "left_semi"
        ).select(rows.columns)
    batch_keys = (
        batch.select(*keys).distinct().withColumn(CANDIDATE_COLUMN, F.lit(True))
    )
    candidates = flag_candidates(rows, batch, keys, CANDIDATE_COLUMN).where(
        F.col(CANDIDATE_COLUMN)
    )
    return lookup(
        candidates, batch_keys, [*keys, CANDIDATE_COLUMN], "left_semi"
    ).select(rows.columns)


def flag_known(rows: DataFrame, table: DataFrame, key: str, flag: str) -> DataFrame:
    """Add a boolean ``flag`` column indicating whether the row's key exists in ``table``. Null keys never match."""
    table_keys = table.select(key).distinct().withColumn(flag, F.lit(True))
    return lookup(rows, table_keys, key, "left").withColumn(
        flag, F.col(flag).isNotNull()
    )


def make_key_prefilter(batch: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that prunes a large table before a join, keeping rows whose integer ``key`` is in ``batch``.

    It never shuffles but may keep false positives. Key range predicates enable data skipping via Parquet statistics,
    and a small, sparse batch is also broadcast for exact filtering. ``batch`` should be materialized.
    """
    batch_keys = batch.select(key).dropna()
    bound_exprs = F.min(key), F.max(key)
    min_key, max_key, key_count = batch_keys.agg(*bound_exprs, F.count("*")).first()
    ranges, key_span = (
        ([(min_key, max_key)], max_key - min_key + 1) if key_count else ([], 0)
    )
    if key_span > KEY_RANGES * key_count:
        # Bucket sparse keys so that an outlier gets its own range instead of widening the others.
        bucket = F.shiftright(
            F.col(key).cast("long"), (key_span // (KEY_RANGES - 1)).bit_length()
        )
        ranges = [
            bounds
            for _, *bounds in batch_keys.groupBy(bucket).agg(*bound_exprs).collect()
        ]
    in_ranges = reduce(
        or_, (F.col(key).between(lower, upper) for lower, upper in ranges), F.lit(False)
    )

    def prefilter(table: DataFrame) -> DataFrame:
        pruned_df = table.where(in_ranges)
        if key_count <= MOST_BROADCAST_KEYS and key_span > 2 * key_count:
            return pruned_df.join(F.broadcast(batch_keys), key, "left_semi").select(
                table.columns
            )
        return pruned_df

    return prefilter


def deduplicate_and_range_partition(rows: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate ``rows`` and range-partition them by ``keys``. The input is scanned several times.

    Duplicates fall in the same range, so one shuffle does both. If a hot key would overload its task, rows are
    deduplicated first in a separate shuffle with map-side partial aggregation.
    """
    sampled_key_counts = (
        rows.select(*keys).sample(SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
    )
    if sampled_key_counts.where(
        F.col("count") > SAMPLE_FRACTION * MAX_ROWS_PER_KEY
    ).isEmpty():
        return rows.repartitionByRange(*keys).distinct()
    return rows.distinct().repartitionByRange(*keys)


def min_per_key(rows: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return one row per key, resolving conflicts with the minimum non-null value of each column."""
    return rows.groupBy(key).agg(*(F.min(column).alias(column) for column in columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
