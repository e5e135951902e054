"""An exact self-join of documents by the Jaccard similarity of their word shingles.

1. Prefix filtering: count every shingle across the corpus and order each set by ascending frequency. Two similar sets
   must share a shingle within a short prefix of that order. Most prefixes contain only shingles unique to their
   document, so those documents are pruned.
2. Sets that share a prefix key form a posting list. Lists with the same minimum member are grouped, so a set is
   shuffled to a few groups rather than to each of its posting lists.
3. Within a group, a block-skipping index generates candidates, and overlaps are derived from those of a similar set.
   Each pair is counted exactly once, in the group that owns its first common key.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.arrays import (
    find_sorted,
    lengths_to_offsets,
    lengths_to_segment_ids,
    pack_arrays,
    concat_ranges,
    run_length_encode,
    unpack_arrays,
)
from fleetlake.llm.buckets import (
    Cells,
    estimate_bucket_count,
    decode_cells,
    gather,
    process_bucket_requests,
    scatter,
    encode_cells,
)
from fleetlake.llm.links import (
    FINGERPRINT_COLUMNS,
    LINK_SUMMARY_SCHEMA,
    group_by_fingerprint,
    replicate_to_tiles,
    assign_components,
    split_tile,
    summarize,
)
from fleetlake.llm.set_index import (
    BlockIndex,
    OverlapCounter,
    ShingleSet,
    ceil_fraction,
)
from fleetlake.llm.tasks import (
    Columns,
    select_id_and_text,
    map_chunks,
    map_groups,
    stored,
    with_text_metrics,
)
from fleetlake.llm.words import hash_words, hash_shingles
from fleetlake.operators.relational import lookup

# Groups are split into slices of about this many sets or shingles, whichever limit is reached first.
SETS_PER_SLICE = 512
SHINGLES_PER_SLICE = 1 << 20

# Maximum size, in 64-bit words, of the single-hash Bloom filter that avoids shingling most texts a second time.
FILTER_WORDS = 1 << 20

# A key is a shingle's bucket plus this many bytes of its hash. Shingles whose keys collide share one frequency.
KEY_BYTES = 4


def similar_documents(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (minimum id in the connected component)
    and ``n_links`` (number of other rows linked directly). ASCII letters are lowercased, and shingles are compared by
    64-bit hash. A text with fewer than ``width`` words forms a single shingle.

    Rows with a null id or no words are never linked. Duplicate rows are treated like any other exact match. Texts
    that share an id are linked only if they are similar. Other columns are ignored.

    Identical sets are deduplicated before comparison. For n distinct sets that are all similar to each other,
    counting the links takes n * n / 2 cheap operations, distributed across tiles.
    """
    return _label_components(docs, width, threshold).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the first row of each ``similar_documents`` component, ordered by id then text, with all its columns.

    Duplicate rows are kept once. All unlinked rows are kept, including those with a null id or no words.
    """
    linked = stored(
        _label_components(docs, width, threshold).where(F.col("n_links") > 0)
    )
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("row")
    )
    near_duplicate_ids = linked.where(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    non_unique_ids = stored(
        rows.groupBy("doc_id")
        .count()
        .where(F.col("count") > 1)
        .select("doc_id")
        .dropna()
    )
    # Materialize the ids so Spark knows their size and shuffles the texts only if there are too many ids to broadcast.
    excluded_ids = stored(near_duplicate_ids.union(non_unique_ids).distinct())
    deduplicated = lookup(rows, excluded_ids, "doc_id", "left_anti").select("row")
    if not non_unique_ids.isEmpty():
        deduplicated = deduplicated.union(
            _resolve_duplicate_ids(
                lookup(rows, non_unique_ids, "doc_id"), linked, width
            )
        )
    return deduplicated.select("row.*")


def _label_components(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return the ``similar_documents`` rows with each set's fingerprint and ``group``."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    prefixes = stored(_compute_prefixes(docs, width, min_similarity))
    fingerprinted = prefixes.where(F.col("print_high").isNotNull())
    distinct_sets = group_by_fingerprint(fingerprinted, "doc_id")
    join_keys = [*FINGERPRINT_COLUMNS, "least_id"]
    candidates = fingerprinted.where(F.size("prefix") > 0).withColumnRenamed(
        "doc_id", "least_id"
    )
    sets = stored(candidates.dropDuplicates(join_keys).join(distinct_sets, join_keys))

    grouped = sets.join(stored(_build_candidate_groups(sets, min_similarity)), "node")
    members = grouped.join(
        _get_candidate_shingles(docs, grouped, width), list(FINGERPRINT_COLUMNS)
    )
    tiles = replicate_to_tiles(
        members.select(
            "node", "copies", "unshared", "prefix", "shingles", F.inline("groups")
        )
    )
    link_summaries = map_groups(
        tiles,
        ["anchor", "tile"],
        partial(_join_tile, threshold=min_similarity),
        LINK_SUMMARY_SCHEMA,
    )
    return assign_components(
        prefixes.select("doc_id", "n_shingles", *FINGERPRINT_COLUMNS),
        "doc_id",
        distinct_sets,
        link_summaries,
    )


def _resolve_duplicate_ids(rows: DataFrame, linked: DataFrame, width: int) -> DataFrame:
    """Deduplicate rows with non-unique ids. The id is ambiguous, so rows are matched to groups by fingerprint."""

    def compute_fingerprints(texts: pa.Array) -> Columns:
        return dict(
            zip(FINGERPRINT_COLUMNS, _build_shingle_sets(texts, width)[1], strict=True)
        )

    fingerprinted = with_text_metrics(
        rows, "row.text", compute_fingerprints, "print_high long, print_low long"
    )
    groups = linked.select(*FINGERPRINT_COLUMNS, "group", "component_id").distinct()
    with_groups = stored(lookup(fingerprinted, groups, FINGERPRINT_COLUMNS, "left"))
    first_row = F.min_by(
        "row", F.struct("row.text", F.col("row").cast("string"))
    ).alias("row")
    representatives = (
        with_groups.where(F.col("doc_id") == F.col("component_id"))
        .groupBy("group")
        .agg(first_row)
    )
    return (
        with_groups.where(F.col("group").isNull())
        .select("row")
        .union(representatives.select("row"))
    )


def _build_shingle_sets(
    texts: pa.Array, width: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each text's sorted set of shingle hashes, and the two halves of each set's 128-bit fingerprint."""
    hashes, offsets = hash_shingles(hash_words(pc.ascii_lower(texts)), width)
    for doc_hashes in np.split(hashes, offsets[1:-1]):
        doc_hashes.sort()
    is_new = np.ones(len(hashes) + 1, bool)
    is_new[1:-1] = hashes[1:] != hashes[:-1]
    is_new[offsets] = True
    sets = np.split(hashes[is_new[:-1]], lengths_to_offsets(is_new)[offsets[1:-1]])
    return (
        sets,
        np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), "<i8")
        .reshape(-1, 2)
        .T,
    )


def _compute_prefixes(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Compute each document's set size, fingerprint, ``unshared`` shingle count and remaining ``prefix`` keys."""
    n_buckets = estimate_bucket_count(docs)
    fields = ("keys", "counts")
    key_bits = 8 * KEY_BYTES

    def build_requests(texts: pa.Array) -> tuple[Cells, bytes]:
        sets, fingerprints = _build_shingle_sets(texts, width)
        sizes = np.array([len(shingles) for shingles in sets])
        hashes = np.concatenate(sets)
        keys = (
            (hashes >> key_bits) * n_buckets >> 64 - key_bits << key_bits
            | hashes % (1 << key_bits)
        ).view(np.int64)
        order = np.argsort(keys)
        keys, counts = run_length_encode(keys[order])
        bucket_offsets = np.searchsorted(keys, np.arange(n_buckets + 1) << key_bits)
        cells = {
            "keys": encode_cells(keys, bucket_offsets, KEY_BYTES),
            "counts": encode_cells(counts, bucket_offsets, 3),
        }
        return cells, pack_arrays(
            sizes, *fingerprints, counts, lengths_to_segment_ids(sizes)[order]
        )

    def aggregate_frequencies(requests: pa.Table) -> Cells:
        keys, offsets = decode_cells(requests["keys"], KEY_BYTES)
        key_idx = np.unique(keys.astype(np.uint32), return_inverse=True)[1]
        totals = np.bincount(key_idx, decode_cells(requests["counts"], 3)[0])
        log_frequency = np.ceil(4 * np.log2(totals)).astype(np.uint8)[key_idx]
        is_shared = log_frequency > 0
        shared_keys = encode_cells(
            keys[is_shared], lengths_to_offsets(is_shared)[offsets], KEY_BYTES
        )
        return {"keys": shared_keys, "counts": encode_cells(log_frequency, offsets, 1)}

    def build_prefixes(state: bytes, responses: pa.Table) -> Columns:
        sizes, high, low, counts, doc_idx = unpack_arrays(state)
        log_frequency, (keys, offsets) = decode_cells(responses["counts"], 1)[
            0
        ], decode_cells(responses["keys"], KEY_BYTES)
        keys |= np.repeat(responses["sender"].to_numpy(), np.diff(offsets)) << key_bits
        is_shared = log_frequency > 0
        doc_idx = doc_idx[np.repeat(is_shared, counts)]
        key_idx = lengths_to_segment_ids(counts[is_shared])
        # The keys are ascending and the sort is stable, so frequency ties break the same way in every document.
        order = np.lexsort(
            (
                log_frequency[is_shared].astype(np.uint8)[key_idx],
                doc_idx.astype(np.uint16),
            )
        )
        shared_sizes = np.bincount(doc_idx, minlength=len(sizes))
        prefix_lengths = np.clip(
            shared_sizes - ceil_fraction(sizes, threshold) + 1, 0, shared_sizes
        )
        prefix_keys = keys[
            key_idx[
                order[
                    concat_ranges(lengths_to_offsets(shared_sizes)[:-1], prefix_lengths)
                ]
            ]
        ]
        prefix = pa.ListArray.from_arrays(
            lengths_to_offsets(prefix_lengths), prefix_keys
        )
        return {
            "n_shingles": sizes,
            "unshared": sizes - shared_sizes,
            "prefix": prefix,
            "high": high,
            "low": low,
        }

    scattered = scatter(docs, build_requests, fields)
    schema = "n_shingles long, unshared long, prefix array<long>, high long, low long"
    is_valid = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    fingerprints = {
        "print_high": F.when(is_valid, F.col("high")),
        "print_low": F.when(is_valid, F.col("low")),
    }
    return (
        gather(
            scattered,
            process_bucket_requests(scattered, aggregate_frequencies, fields),
            build_prefixes,
            schema,
        )
        .withColumns(fingerprints)
        .drop("high", "low")
    )


def _build_candidate_groups(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's ``groups``: the group key (``anchor``), its ``slices`` and the set's keys ``owned`` by it."""
    postings = sets.select(
        "node", "n_shingles", "unshared", F.posexplode("prefix").alias("step", "key")
    )
    # In a similar pair, at least this fraction of the smaller set remains at the first common key.
    min_fraction = 2 * threshold / (1 + threshold)
    n_remaining = F.col("n_shingles") - F.col("unshared") - F.col("step")
    in_index_prefix = (
        n_remaining * min_fraction.denominator
        >= F.col("n_shingles") * min_fraction.numerator
    )
    has_candidates = (F.count("*") > 1) & F.bool_or(in_index_prefix)
    key_anchors = (
        postings.groupBy("key")
        .agg(F.min("node").alias("anchor"), has_candidates.alias("useful"))
        .where("useful")
    )
    by_member = lookup(postings, key_anchors, "key").groupBy(
        "anchor", "node", "n_shingles"
    )
    members = stored(by_member.agg(F.collect_list("key").alias("owned")))
    n_slices = F.ceil(
        F.greatest(
            F.count("*") / SETS_PER_SLICE, F.sum("n_shingles") / SHINGLES_PER_SLICE
        )
    )
    with_slices = lookup(
        members, members.groupBy("anchor").agg(n_slices.alias("slices")), "anchor"
    )
    groups = F.collect_list(F.struct("anchor", "slices", "owned"))
    return with_slices.groupBy("node").agg(groups.alias("groups"))


def _get_candidate_shingles(
    docs: DataFrame, wanted: DataFrame, width: int
) -> DataFrame:
    """Return the ``wanted`` shingle sets by fingerprint, plus a few false positives, without shuffling any text."""

    def get_bloom_columns(column: str) -> dict[str, Column]:
        hashed = F.xxhash64(column)
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(hashed, F.lit(64)).cast("int")
        )
        return {
            "word": F.pmod(F.shiftright(hashed, 6), F.lit(FILTER_WORDS)),
            "bit": bit,
        }

    def shingle_chunk(chunk: pa.RecordBatch) -> Columns:
        sets, (high, low) = _build_shingle_sets(chunk["text"], width)
        return {
            "print_high": high,
            "print_low": low,
            "shingles": [shingles.tobytes() for shingles in sets],
        }

    bloom_filter = (
        wanted.withColumns(get_bloom_columns("least_id"))
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
    )
    joined = (
        select_id_and_text(docs)
        .withColumns(get_bloom_columns("doc_id"))
        .join(F.broadcast(bloom_filter), "word")
    )
    texts = joined.where(F.col("bits").bitwiseAND(F.col("bit")) != 0).select("text")
    sets = map_chunks(
        texts, shingle_chunk, "print_high long, print_low long, shingles binary"
    )
    return sets.dropDuplicates(list(FINGERPRINT_COLUMNS))


def _join_tile(tile: pa.Table, threshold: Fraction) -> Columns:
    sets = [
        ShingleSet(
            np.frombuffer(shingles.as_py(), np.uint64),
            unshared.as_py(),
            prefix.values.to_numpy(),
        )
        for shingles, unshared, prefix in zip(
            tile["shingles"], tile["unshared"], tile["prefix"], strict=True
        )
    ]
    probe_rows, indexed_rows, is_diagonal = split_tile(tile)
    left = [indexed_rows[:0]]
    right = [indexed_rows[:0]]
    if len(indexed_rows):
        owned_keys = np.sort(pc.list_flatten(tile["owned"]).to_numpy())
        indexed_sets = [sets[row] for row in indexed_rows]
        index = BlockIndex(indexed_sets, threshold)
        overlap_counter = OverlapCounter(indexed_sets)
        sizes = np.array([len(shingle_set.shingles) for shingle_set in sets])
        for probe in sorted(
            probe_rows[is_diagonal:], key=lambda row: (sets[row].prefix[-1], sizes[row])
        ):
            candidates, first_keys = index.candidates(sets[probe])
            candidates = candidates[
                (find_sorted(owned_keys, first_keys) >= 0)
                & (candidates < probe if is_diagonal else True)
            ]
            if len(candidates):
                overlaps = overlap_counter.of(sets[probe].shingles)[candidates]
                candidate_rows = indexed_rows[candidates]
                union_sizes = sizes[probe] + sizes[candidate_rows] - overlaps
                right.append(
                    candidate_rows[overlaps >= ceil_fraction(union_sizes, threshold)]
                )
                left.append(np.full(len(right[-1]), probe))
    return summarize(tile, np.concatenate(left), np.concatenate(right))
