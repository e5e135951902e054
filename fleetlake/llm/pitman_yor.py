"""A hierarchical Pitman-Yor bigram language model (Teh, ACL 2006).

In the Chinese restaurant process representation, each context word has its own restaurant. Each of its tables is a
customer in a shared parent restaurant, whose base distribution is uniform over the vocabulary plus one unknown word.

Word and bigram statistics grow with the corpus, so they stay distributed in hash buckets. Bigrams are partitioned by
their own key, which spreads a frequent context across all buckets. In a blocked Gibbs sweep, word buckets send their
rates to bigram buckets, which sample each dish's table count independently and return totals. Only global aggregates
are collected to the driver. All sampling is seeded, so task retries are deterministic.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count, islice, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.arrays import (
    find_sorted,
    gaps,
    lengths_to_offsets,
    pack_arrays,
    sum_segments,
    run_length_encode,
    mix64,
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
from fleetlake.llm.seating import sample_log_auxiliary, sample_table_counts
from fleetlake.llm.tasks import (
    Columns,
    Store,
    ddl_to_arrow_schema,
    map_batches,
    map_groups,
    stored,
    working_tables,
)
from fleetlake.llm.words import hash_words

# Bit width of word and bigram hash keys. Word key 0 is the end-of-text token, and the context of a text's first word.
KEY_BITS = 62
KEY_MASK = (1 << KEY_BITS) - 1

# The sampling steps of a sweep. Each has an independent random stream per bucket.
RANDOM_STREAMS = ("parent", "weights", "openness", "tables", "parent_tables")

# State of a word bucket between sweeps. ``routes`` lists the words that each bigram bucket needs. ``one_each`` holds
# baseline counts (one table per dish) by context and by dish. ``tables`` holds the full counts, plus the parent's.
SEATING_SCHEMA = "target long, routes binary, one_each binary, tables binary, n_tables long, n_parent long, weight double"


@dataclass(frozen=True)
class Priors:
    """Discount and strength hyperparameters of the context restaurants and their parent."""

    discount: float = 0.8
    strength: float = 10.0
    parent_discount: float = 0.5
    parent_strength: float = 10.0

    def __post_init__(self):
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("Discounts must lie between 0 and 1")
        if min(self.strength, self.parent_strength) <= 0:
            raise ValueError("Strengths must be positive")


class SeatingTotals(NamedTuple):
    """Global totals of a seating arrangement: context tables, parent tables and the words' Dirichlet weights."""

    tables: int
    parent_tables: int
    weight: float


class GibbsSweep(NamedTuple):
    """Seeded sampling steps for one Gibbs sweep."""

    priors: Priors
    seed: int
    number: int

    def random(self, stream: str, bucket: int = 0) -> np.random.Generator:
        return np.random.default_rng(
            [self.seed, self.number, RANDOM_STREAMS.index(stream), bucket]
        )

    def weights(
        self, bucket: int, dish_tables: np.ndarray, parent_tables: np.ndarray
    ) -> np.ndarray:
        return self.random("weights", bucket).standard_gamma(
            dish_tables - self.priors.parent_discount * parent_tables
        )

    def further_tables(
        self, messages: pa.Table, bigrams: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each repeated bigram's context and dish indices into the received words, and its sampled extra tables."""
        contexts, dishes, customers = unpack_arrays(bigrams["repeated"][0].as_py())
        packed_rates = decode_cells(messages.sort_by("sender")["rates"], 8)[0]
        log_auxiliary, log_parent = (
            packed_rates.view(np.float32).reshape(-1, 2).T.astype(float)
        )
        log_rates = log_auxiliary[contexts] + log_parent[dishes]
        rng = self.random("tables", bigrams["target"][0].as_py())
        return (
            contexts,
            dishes,
            sample_table_counts(customers, log_rates, self.priors.discount, rng) - 1,
        )


class GibbsSample(NamedTuple):
    """A Gibbs sweep with its input rate messages and resulting seating arrangement."""

    sweep: GibbsSweep
    offers: DataFrame
    seating: DataFrame
    totals: SeatingTotals


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``counts`` has a few rows per bucket: word counts, bigram counts and sampled table counts."""

    priors: Priors
    counts: DataFrame
    buckets: int
    tokens: int
    distinct_words: int
    samples: tuple[SeatingTotals, ...]


def fit_language_model(
    docs: DataFrame,
    priors: Priors = Priors(),
    burn_in: int = 5,
    samples: int = 3,
    seed: int = 0,
) -> LanguageModel:
    """Count the words and bigrams in ``docs``, and retain ``samples`` Gibbs samples after ``burn_in`` sweeps.

    ASCII letters are lowercased. Each text gets an end-of-text token, so a null or empty text has one token.
    Duplicate rows are all counted. Empty input gives an empty vocabulary, where the unknown word has probability 1.
    """
    if burn_in < 0 or samples < 1:
        raise ValueError("burn_in must not be negative, and samples must be positive")
    num_buckets = estimate_bucket_count(docs)

    def select_part(name: str, df: DataFrame, column: str) -> DataFrame:
        return df.select(
            F.col("target").alias("bucket"),
            F.lit(name).alias("part"),
            F.col(column).alias("cell"),
        )

    # The intermediate tables are larger than the model, so clean them up before scoring.
    with working_tables(docs.sparkSession) as store:
        bigrams = store(_count_bigrams(docs, num_buckets))
        words = store(_count_words(bigrams, num_buckets, GibbsSweep(priors, seed, 0)))
        num_tokens, vocab_size = (
            words.agg(F.sum("n_tokens"), F.sum("n_words")).fillna(0).first()
        )
        gibbs_samples = list(
            islice(
                _run_gibbs_sampler(bigrams, words, vocab_size, priors, seed, store),
                burn_in,
                burn_in + samples,
            )
        )
        parts = [
            select_part("words", words, "words"),
            select_part("pairs", bigrams, "pairs"),
        ]
        parts += [
            select_part(f"tables {i}", sample.seating, "tables")
            for i, sample in enumerate(gibbs_samples)
        ]
        parts.append(
            select_part(
                "further", store(_sum_extra_tables(bigrams, gibbs_samples)), "further"
            )
        )
        counts = stored(reduce(DataFrame.union, parts))
    return LanguageModel(
        priors,
        counts,
        num_buckets,
        num_tokens,
        vocab_size,
        tuple(sample.totals for sample in gibbs_samples),
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score``, ``score`` and ``perplexity`` for each row.

    ``score`` is the log10 probability of the whole text, with token probabilities averaged over the Gibbs samples.
    ``unigram_score`` is a baseline from a unigram model with add-one smoothing. Null text is treated as empty.
    IDs may be null or duplicated, and other columns are ignored.
    """
    priors = model.priors
    num_buckets = model.buckets
    samples = model.samples
    base_prob = 1 / (model.distinct_words + 1)
    smoothed_total = model.tokens + model.distinct_words + 1
    fields = ("pairs", "words")
    # When scoring more text than the model was fitted on, split each bucket's lookups across several shards.
    num_shards = max(1, estimate_bucket_count(docs) // num_buckets)

    def build_requests(texts: pa.Array) -> tuple[Cells, bytes]:
        words, tokens = _tokenize(texts)
        bigrams = run_length_encode(np.sort(_compute_bigram_keys(words, tokens)))[0]
        cells = {
            "pairs": _pack_segments(
                _find_bucket_boundaries(bigrams, num_buckets, num_shards),
                lambda segment: [gaps(bigrams[segment])],
            ),
            "words": _pack_segments(
                _find_bucket_boundaries(words, num_buckets, num_shards),
                lambda segment: [gaps(words[segment])],
            ),
        }
        return cells, pack_arrays(gaps(words), tokens)

    def lookup_counts(requests: pa.Table, model_rows: pa.Table) -> Cells:
        cells = dict(
            zip(model_rows["part"].to_pylist(), model_rows["cell"], strict=True)
        )

        def unpack_part(name: str, num_arrays: int) -> list[np.ndarray]:
            return (
                unpack_arrays(cells[name].as_py())
                if name in cells
                else [np.zeros(0, np.int64)] * num_arrays
            )

        (bigram_deltas, bigram_counts), (word_deltas, word_counts) = unpack_part(
            "pairs", 2
        ), unpack_part("words", 2)
        extra_tables = np.zeros_like(bigram_counts)
        extra_tables[bigram_counts > 1] = unpack_part("further", 1)[0]
        tables = [
            array
            for i in range(len(samples))
            for array in unpack_part(f"tables {i}", 3)
        ]
        return {
            "pairs": _lookup_values(
                requests["pairs"],
                np.cumsum(bigram_deltas),
                [bigram_counts, extra_tables],
            ),
            "words": _lookup_values(
                requests["words"], np.cumsum(word_deltas), [word_counts, *tables]
            ),
        }

    def compute_scores(chunk_state: bytes, responses: pa.Table) -> Columns:
        word_deltas, tokens = unpack_arrays(chunk_state)
        contexts = np.roll(tokens, 1)
        offsets = np.append(0, np.flatnonzero(tokens == 0) + 1)
        bigram_indices = np.unique(
            _compute_bigram_keys(np.cumsum(word_deltas), tokens), return_inverse=True
        )[1]
        (bigram_counts, extra_tables), (word_counts, *tables) = _unpack_segments(
            responses["pairs"]
        ), _unpack_segments(responses["words"])
        numerators = (
            bigram_counts
            - priors.discount * ((bigram_counts > 0) + extra_tables / len(samples))
        )[bigram_indices]
        for i, totals in enumerate(samples):
            context_tables, dish_tables, parent_tables = tables[3 * i : 3 * i + 3]
            backoff_mass = (
                priors.parent_strength + priors.parent_discount * totals.parent_tables
            )
            parent_probs = (
                dish_tables
                - priors.parent_discount * parent_tables
                + backoff_mass * base_prob
            )
            parent_probs /= (priors.parent_strength + totals.tables) * len(samples)
            numerators += (priors.strength + priors.discount * context_tables)[
                contexts
            ] * parent_probs[tokens]
        return {
            "n_tokens": np.diff(offsets),
            "n_known": sum_segments((word_counts > 0)[tokens], offsets),
            "unigram_score": sum_segments(
                np.log10((word_counts + 1) / smoothed_total)[tokens], offsets
            ),
            "score": sum_segments(
                np.log10(numerators / (priors.strength + word_counts)[contexts]),
                offsets,
            ),
        }

    first_shard = F.col("bucket") * num_shards
    lookup_df = model.counts.select(
        F.explode(F.sequence(first_shard, first_shard + num_shards - 1)).alias(
            "target"
        ),
        "part",
        "cell",
    )
    requests_df = scatter(docs, build_requests, fields)
    schema = "n_tokens long, n_known long, unigram_score double, score double"
    scored = gather(
        requests_df,
        process_bucket_requests(requests_df, lookup_counts, fields, lookup_df),
        compute_scores,
        schema,
    )
    return scored.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct token hashes and each token's index into them."""
    words = hash_words(pc.ascii_lower(texts))
    hashes = (words.hashes >> 64 - KEY_BITS).view(np.int64).clip(min=1)
    tokens, vocab = pd.factorize(
        np.insert(hashes, words.offsets[1:], 0), sort=True, size_hint=len(hashes) // 4
    )
    return vocab, tokens


def _compute_bigram_keys(words: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Return each token's bigram key. The final end-of-text token wraps around as the first token's context."""
    return mix64(words).view(np.int64)[np.roll(tokens, 1)] + words[tokens] & KEY_MASK


def _recover_word_keys(bigram_keys: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    return bigram_keys - mix64(contexts).view(np.int64) & KEY_MASK


def _find_bucket_boundaries(
    keys: np.ndarray, num_buckets: int, num_shards: int = 1
) -> np.ndarray:
    """Return the offsets that split sorted ``keys`` into buckets, with ``num_shards`` shards per bucket."""
    width = (1 << KEY_BITS) // num_buckets
    starts = np.arange(num_buckets)[:, None] * width + np.arange(num_shards) * (
        width // num_shards
    )
    return np.append(np.searchsorted(keys, starts.ravel()), len(keys))


def _pack_segments(
    offsets: np.ndarray, get_arrays: Callable[[slice], Sequence[np.ndarray]]
) -> pa.Array:
    """Serialize each segment's arrays into a binary cell. Empty segments produce empty cells."""
    return pa.array(
        [
            pack_arrays(*get_arrays(slice(*bounds))) if bounds[0] < bounds[1] else b""
            for bounds in pairwise(offsets)
        ],
        pa.binary(),
    )


def _unpack_segments(
    cells: pa.ChunkedArray, decode: Callable[..., Sequence] = lambda *arrays: arrays
) -> list[np.ndarray]:
    """Deserialize each non-empty cell, apply ``decode``, and concatenate the corresponding arrays."""
    segments = (decode(*unpack_arrays(cell)) for cell in cells.to_pylist() if cell)
    return [np.concatenate(arrays) for arrays in zip(*segments, strict=True)]


def _lookup_values(
    requests: pa.ChunkedArray, keys: np.ndarray, values: Sequence[np.ndarray]
) -> list[bytes]:
    """Return a cell of ``values`` for each cell of requested keys, using 0 for missing keys."""
    padded = np.pad(values, ((0, 0), (0, 1)))
    return [
        cell
        and pack_arrays(
            *padded[:, find_sorted(keys, np.cumsum(unpack_arrays(cell)[0]))]
        )
        for cell in requests.to_pylist()
    ]


def _sum_by_index(
    indices: np.ndarray, values: np.ndarray | None, size: int
) -> np.ndarray:
    return np.bincount(indices, values, size).astype(np.int64)


def _flat_map_rows(
    df: DataFrame, func: Callable[..., Columns], schema: str
) -> DataFrame:
    """Call ``func`` with each row's values and flatten the resulting rows."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                yield func(*(value.as_py() for value in row))

    return map_batches(df, process_batches, schema)


def _process_buckets(
    messages_df: DataFrame,
    state_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup each bucket's messages with its row in ``state_df`` and apply ``func``."""
    arrow_schema = ddl_to_arrow_schema(schema)
    groups = messages_df.groupBy("target").cogroup(state_df.groupBy("target"))
    return groups.applyInArrow(
        lambda messages, state: pa.table(
            dict(func(messages, state)), schema=arrow_schema
        ),
        schema,
    )


def _count_bigrams(docs: DataFrame, num_buckets: int) -> DataFrame:
    """Return each bucket's bigram counts (``pairs``), per-word totals (``words``) and any ``repeated`` bigrams."""

    def count_chunk(texts: pa.Array) -> tuple[Cells, None]:
        words, tokens = _tokenize(texts)
        keys = _compute_bigram_keys(words, tokens)
        order = np.argsort(keys)
        keys, counts = run_length_encode(keys[order])
        contexts = tokens[order[lengths_to_offsets(counts)[:-1]] - 1]

        def encode_segment(segment: slice) -> list[np.ndarray]:
            distinct_contexts, indices = np.unique(
                contexts[segment], return_inverse=True
            )
            return [
                gaps(keys[segment]),
                counts[segment],
                gaps(words[distinct_contexts]),
                indices,
            ]

        return {
            "pairs": _pack_segments(
                _find_bucket_boundaries(keys, num_buckets), encode_segment
            )
        }, None

    def merge_counts(
        cells: pa.ChunkedArray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, counts, contexts = _unpack_segments(
            cells,
            lambda deltas, chunk_counts, word_deltas, indices: (
                np.cumsum(deltas),
                chunk_counts,
                np.cumsum(word_deltas)[indices],
            ),
        )
        order = np.argsort(keys)
        keys, sender_counts = run_length_encode(keys[order])
        offsets = lengths_to_offsets(sender_counts)
        return keys, sum_segments(counts[order], offsets), contexts[order[offsets[:-1]]]

    def count_bucket(messages: pa.Table) -> Columns:
        keys, counts, contexts = merge_counts(messages["pairs"])
        indices, words = pd.factorize(
            np.append(contexts, _recover_word_keys(keys, contexts)),
            sort=True,
            size_hint=1 << 16,
        )
        indices, is_repeated, is_needed = (
            indices.reshape(2, -1),
            counts > 1,
            np.zeros(len(words), bool),
        )
        is_needed[indices[:, is_repeated]] = True
        baseline_tables = [_sum_by_index(side, None, len(words)) for side in indices]
        needed_indices = np.cumsum(is_needed) - 1
        return {
            "target": messages["target"][:1],
            "pairs": [pack_arrays(gaps(keys), counts)],
            "words": [
                pack_arrays(
                    gaps(words),
                    is_needed,
                    _sum_by_index(indices[0], counts, len(words)),
                    *baseline_tables,
                )
            ],
            "repeated": [
                (
                    pack_arrays(
                        *needed_indices[indices[:, is_repeated]], counts[is_repeated]
                    )
                    if is_repeated.any()
                    else None
                )
            ],
        }

    messages_df = scatter(docs, count_chunk, ("pairs",))
    return map_groups(
        messages_df,
        ["target"],
        count_bucket,
        "target long, pairs binary, words binary, repeated binary",
    )


def _count_words(
    bigrams: DataFrame, num_buckets: int, first_sweep: GibbsSweep
) -> DataFrame:
    """Return each bucket's word counts and its initial seating of one table per dish."""

    def partition_words(bucket: int, cell: bytes) -> Columns:
        deltas, *totals = unpack_arrays(cell)
        words = np.cumsum(deltas)
        offsets = _find_bucket_boundaries(words, num_buckets)
        cells = _pack_segments(
            offsets,
            lambda segment: [
                gaps(words[segment]),
                *(array[segment] for array in totals),
            ],
        )
        targets = np.flatnonzero(np.diff(offsets))
        return {
            "target": targets,
            "sender": np.full(len(targets), bucket),
            "words": cells.take(targets),
        }

    def count_bucket(messages: pa.Table) -> Columns:
        keys, is_needed, lengths, *totals = _unpack_segments(
            messages["words"],
            lambda deltas, is_needed, *totals: (
                np.cumsum(deltas),
                is_needed,
                [is_needed.sum()],
                *totals,
            ),
        )
        words, indices = np.unique(keys, return_inverse=True)
        word_counts, *baseline_tables = (
            _sum_by_index(indices, array, len(words)) for array in totals
        )
        return {
            **_build_seating(
                messages["target"][0].as_py(),
                first_sweep,
                *baseline_tables,
                np.ones_like(word_counts),
            ),
            "routes": [
                pack_arrays(
                    messages["sender"].to_numpy()[lengths > 0],
                    lengths[lengths > 0],
                    indices[is_needed > 0],
                )
            ],
            "one_each": [pack_arrays(*baseline_tables)],
            "words": [pack_arrays(gaps(words), word_counts)],
            "n_tokens": [word_counts.sum()],
            "n_words": [len(words)],
        }

    messages_df = _flat_map_rows(
        bigrams.select("target", "words"),
        partition_words,
        "target long, sender long, words binary",
    )
    return map_groups(
        messages_df,
        ["target"],
        count_bucket,
        f"{SEATING_SCHEMA}, words binary, n_tokens long, n_words long",
    )


def _build_seating(
    bucket: int,
    next_sweep: GibbsSweep,
    context_tables: np.ndarray,
    dish_tables: np.ndarray,
    parent_tables: np.ndarray,
) -> Columns:
    """Build a bucket's seating row from its table counts, including the totals that ``next_sweep`` needs."""
    return {
        "target": [bucket],
        "tables": [pack_arrays(context_tables, dish_tables, parent_tables)],
        "n_tables": [dish_tables.sum()],
        "n_parent": [parent_tables.sum()],
        "weight": [next_sweep.weights(bucket, dish_tables, parent_tables).sum()],
    }


def _aggregate_totals(seating: DataFrame) -> SeatingTotals:
    # Sum as decimals so the result does not depend on aggregation order.
    sums = seating.agg(
        F.sum("n_tables"),
        F.sum("n_parent"),
        F.sum(F.col("weight").cast("decimal(38, 12)")),
    ).first()
    return SeatingTotals(sums[0] or 0, sums[1] or 0, float(sums[2] or 0))


def _filter_repeated_bigrams(bigrams: DataFrame) -> DataFrame:
    """Keep the buckets with bigrams to resample. A bigram that occurs once always has one table."""
    return bigrams.select("target", "repeated").where(F.col("repeated").isNotNull())


def _run_gibbs_sampler(
    bigrams: DataFrame,
    seating: DataFrame,
    vocab_size: int,
    priors: Priors,
    seed: int,
    store: Store,
) -> Iterator[GibbsSample]:
    """Yield Gibbs samples indefinitely, using ``seating`` as the initial state."""
    totals = _aggregate_totals(seating)
    base_prob = 1 / (vocab_size + 1)
    for iteration in count():
        sweep = GibbsSweep(priors, seed, iteration)
        rng = sweep.random("parent")
        discount = priors.parent_discount
        strength = priors.parent_strength
        backoff_mass = rng.standard_gamma(strength + discount * totals.parent_tables)
        parent_log_rate = sample_log_auxiliary(
            totals.parent_tables, discount, strength, rng
        ) + np.log(base_prob)
        messages_df = _build_word_messages(
            seating, sweep, backoff_mass * base_prob, totals.weight + backoff_mass
        )
        seating = store(
            _resample_seating(bigrams, seating, messages_df, sweep, parent_log_rate)
        )
        totals = _aggregate_totals(seating)
        yield GibbsSample(sweep, messages_df, seating, totals)


def _build_word_messages(
    seating: DataFrame, sweep: GibbsSweep, backoff_per_word: float, total_weight: float
) -> DataFrame:
    """Build messages to the bigram buckets with each word's log auxiliary variable and log parent probability."""

    def build_messages(bucket: int, routes: bytes, tables: bytes) -> Columns:
        (targets, lengths, indices), (context_tables, dish_tables, parent_tables) = (
            unpack_arrays(routes),
            unpack_arrays(tables),
        )
        priors = sweep.priors
        rng = sweep.random("openness", bucket)
        log_auxiliary = sample_log_auxiliary(
            context_tables, priors.discount, priors.strength, rng
        )
        # The parent distribution is Dirichlet over its tables; the mass for new tables is split by its expected value.
        log_parent = np.log(
            (sweep.weights(bucket, dish_tables, parent_tables) + backoff_per_word)
            / total_weight
        )
        packed_rates = (
            np.column_stack([log_auxiliary[indices], log_parent[indices]])
            .astype(np.float32)
            .ravel()
            .view(np.int64)
        )
        cells = encode_cells(packed_rates, lengths_to_offsets(lengths), 8)
        return {
            "target": targets,
            "sender": np.full(len(targets), bucket),
            "rates": cells,
        }

    return _flat_map_rows(
        seating.select("target", "routes", "tables"),
        build_messages,
        "target long, sender long, rates binary",
    )


def _resample_seating(
    bigrams: DataFrame,
    seating: DataFrame,
    messages_df: DataFrame,
    sweep: GibbsSweep,
    parent_log_rate: float,
) -> DataFrame:
    """Sample table counts for all context restaurants, aggregate them by word, then sample the parent's."""

    def sample_context_tables(messages: pa.Table, state: pa.Table) -> Columns:
        messages = messages.sort_by("sender")
        *word_indices, extra_tables = sweep.further_tables(messages, state)
        offsets = decode_cells(messages["rates"], 8)[1]
        totals = np.array(
            [
                _sum_by_index(indices, extra_tables, offsets[-1])
                for indices in word_indices
            ]
        )
        cells = _pack_segments(offsets, lambda segment: totals[:, segment])
        return {
            "target": messages["sender"],
            "sender": messages["target"],
            "further": cells,
        }

    def sample_parent_tables(messages: pa.Table, state: pa.Table) -> Columns:
        bucket = state["target"][0].as_py()
        tables = np.array(unpack_arrays(state["one_each"][0].as_py()))
        senders, lengths, indices = unpack_arrays(state["routes"][0].as_py())
        bounds_by_sender = dict(
            zip(senders.tolist(), pairwise(lengths_to_offsets(lengths)), strict=True)
        )
        for sender, cell in zip(
            messages["sender"].to_pylist(), messages["further"].to_pylist(), strict=True
        ):
            tables[:, indices[slice(*bounds_by_sender[sender])]] += unpack_arrays(cell)
        log_rates = np.full(len(tables[1]), parent_log_rate)
        rng = sweep.random("parent_tables", bucket)
        parent_tables = sample_table_counts(
            tables[1], log_rates, sweep.priors.parent_discount, rng
        )
        new_seating = _build_seating(
            bucket, sweep._replace(number=sweep.number + 1), *tables, parent_tables
        )
        return {**new_seating, "routes": state["routes"], "one_each": state["one_each"]}

    extra_tables_df = _process_buckets(
        messages_df,
        _filter_repeated_bigrams(bigrams),
        sample_context_tables,
        "target long, sender long, further binary",
    )
    state_df = seating.select(F.col("target").alias("target"), "routes", "one_each")
    return _process_buckets(
        extra_tables_df, state_df, sample_parent_tables, SEATING_SCHEMA
    )


def _sum_extra_tables(bigrams: DataFrame, samples: Sequence[GibbsSample]) -> DataFrame:
    """Replay the samples' seeded draws and sum each repeated bigram's tables beyond the first, per bucket."""
    sweeps = [sample.sweep for sample in samples]

    def sum_bucket(messages: pa.Table, state: pa.Table) -> Columns:
        extra_tables = (
            sweep.further_tables(
                messages.filter(pc.field("sweep") == sweep.number), state
            )[2]
            for sweep in sweeps
        )
        return {"target": state["target"], "further": [pack_arrays(sum(extra_tables))]}

    messages_df = reduce(
        DataFrame.union,
        (
            sample.offers.withColumn("sweep", F.lit(sample.sweep.number))
            for sample in samples
        ),
    )
    return _process_buckets(
        messages_df,
        _filter_repeated_bigrams(bigrams),
        sum_bucket,
        "target long, further binary",
    )
