"""Compression-based quality rules: the compression ratio of prose falls within a length-dependent band."""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.arrays import lengths_to_offsets, sum_segments
from fleetlake.llm.tasks import Columns, with_text_metrics
from fleetlake.llm.words import EncodedWords, hash_words, hash_shingles, split_words

SYMBOLS = b"#*$%&|<>"

METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, ratio double, repetitive_share double, incompressible_share double, reason string"
)

# (length in bytes, min ratio, max ratio) for prose at level 3, where ratio is compressed over uncompressed size.
# Short texts compress less because they allow fewer back-references. Intermediate lengths are interpolated.
PROSE_RATIO_BANDS = (
    (16, 0.60, 2.00),
    (128, 0.45, 1.06),
    (256, 0.38, 0.93),
    (1024, 0.26, 0.77),
    (4096, 0.21, 0.68),
    (16384, 0.17, 0.62),
    (65536, 0.15, 0.60),
)

# A fitted band extends this many interquartile ranges beyond the quartiles (Tukey's fences for extreme outliers).
IQR_MULTIPLIER = 3.0

# With fewer documents, the quartiles are too noisy to fit a band.
MIN_DOCUMENTS_PER_BAND = 30


@dataclass(frozen=True)
class CompressionRules:
    """A document fails if its ratio is outside the band or outlier chunks exceed ``stray_share`` of its bytes."""

    bands: tuple[tuple[int, float, float], ...] = PROSE_RATIO_BANDS
    level: int = 3
    chunk_bytes: int = 2048
    stray_share: float = 0.3
    least_words: int = 50
    repeat_percent: int = 50

    def outside(
        self, lengths: np.ndarray, ratios: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the ratios below and above the band for their length. Texts too short for any band pass."""
        band_lengths, min_ratios, max_ratios = zip(*self.bands, strict=True)
        interpolate = partial(
            np.interp, np.log(lengths.clip(min=1)), np.log(band_lengths)
        )
        has_band = lengths >= band_lengths[0]
        return has_band & (ratios < interpolate(min_ratios)), has_band & (
            ratios > interpolate(max_ratios)
        )


def fit_ratio_bands(
    docs_df: DataFrame, rules: CompressionRules = CompressionRules()
) -> CompressionRules:
    """Return ``rules`` with a band fitted to the ratio quartiles of each log2 length bin in ``docs_df``.

    Texts are deduplicated by minimum shingle hash so that a heavily duplicated text cannot collapse a band.
    Bins with too few documents keep their band from ``rules``, and texts too short for any band are ignored.
    """
    band_lengths, min_ratios, max_ratios = zip(*rules.bands, strict=True)
    schema = "length long, ratio double, sketch long"
    metrics_df = with_text_metrics(
        docs_df.select("text"), "text", partial(_size, level=rules.level), schema
    )
    duplicate_groups = metrics_df.groupBy(
        (F.length(F.bin("length")) - 1).alias("doubling"), "sketch"
    )
    deduplicated_df = duplicate_groups.agg(
        F.max(F.struct("length", "ratio")).alias("one")
    ).select("doubling", "one.*")
    # Rounding limits the ratios to a few thousand distinct values, regardless of corpus size.
    quartiles = F.percentile(F.round("ratio", 4), [0.25, 0.75])
    length_bins = deduplicated_df.where(F.col("length") >= band_lengths[0]).groupBy(
        "doubling"
    )
    fitted_bands = {
        log2_length: (
            total_length // count,
            q1 - IQR_MULTIPLIER * (q3 - q1),
            q3 + IQR_MULTIPLIER * (q3 - q1),
        )
        for log2_length, count, total_length, (q1, q3) in length_bins.agg(
            F.count("*"), F.sum("length"), quartiles
        ).collect()
        if count >= MIN_DOCUMENTS_PER_BAND and q1 < q3
    }
    adjacent_lengths = {
        3 << log2_length + step >> 1
        for log2_length in fitted_bands
        for step in (-1, 1)
        if log2_length + step >= 0
    }
    fallback_bands = [
        (
            length,
            *(
                float(np.interp(np.log(length), np.log(band_lengths), limits))
                for limits in (min_ratios, max_ratios)
            ),
        )
        for length in adjacent_lengths.union(band_lengths)
        if length >= band_lengths[0] and length.bit_length() - 1 not in fitted_bands
    ]
    return replace(
        rules, bands=tuple(sorted([*fitted_bands.values(), *fallback_bands]))
    )


def evaluate_compression_rules(
    docs_df: DataFrame, rules: CompressionRules = CompressionRules()
) -> DataFrame:
    """Add quality metrics and a pass/fail result for each full ``text``, replacing columns with the same names.

    - ``n_words``: word count; ``word_chars``: code points in words; ``n_symbols``: count of ``#*$%&|<>`` characters.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a repeated trigram.
    - ``base_failed``: whether there are too few words or too many repeated words.
    - ``ratio``: Zstandard size divided by UTF-8 size, null for an empty text.
    - ``repetitive_share`` and ``incompressible_share``: the fraction of bytes in chunks below and above their band.
    - ``kept``: whether the document passes; otherwise ``reason`` is the first rule it fails.

    Each row is evaluated on its text alone. A null text is treated as empty, so it fails for having too few words.
    """
    return with_text_metrics(
        docs_df, "text", partial(_compute_metrics, rules=rules), METRICS_SCHEMA
    )


def _size(texts: pa.Array, level: int) -> Columns:
    compress = zstandard.ZstdCompressor(level).compress
    encoded = texts.fill_null("").cast(pa.binary()).to_pylist()
    hashes, offsets = hash_shingles(hash_words(texts), 5)
    return {
        "length": list(map(len, encoded)),
        "ratio": [
            len(compress(text)) / len(text) if text else None for text in encoded
        ],
        "sketch": [
            shingles.min() if len(shingles) else 0
            for shingles in np.split(hashes.view(np.int64), offsets[1:-1])
        ],
    }


def _compute_metrics(texts: pa.Array, rules: CompressionRules) -> Columns:
    words = split_words(texts)
    encoded = texts.fill_null("").cast(pa.binary()).to_pylist()
    repeat_counts = _count_repeated_words(words)
    ratios, (below_band, above_band), (fraction_below, fraction_above) = (
        _compute_compression_ratios(encoded, rules)
    )
    failures = {
        "few_words": words.counts < rules.least_words,
        "repeated_words": 100 * repeat_counts > rules.repeat_percent * words.counts,
        "repetitive": below_band,
        "incompressible": above_band,
        "stray_chunks": fraction_below + fraction_above > rules.stray_share,
    }
    reasons = np.select(list(failures.values()), list(failures), "")
    return {
        "n_words": words.counts,
        "word_chars": sum_segments(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes], words.offsets
        ),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in encoded
        ],
        "n_dup_lines": list(map(_count_duplicate_lines, encoded)),
        "n_repeat_words": repeat_counts,
        "base_failed": failures["few_words"] | failures["repeated_words"],
        "kept": reasons == "",
        "ratio": pa.array(ratios, mask=np.isnan(ratios)),
        "repetitive_share": fraction_below,
        "incompressible_share": fraction_above,
        "reason": pa.array(reasons, mask=reasons == ""),
    }


def _compute_compression_ratios(
    texts: list[bytes], rules: CompressionRules
) -> tuple[np.ndarray, tuple, list[np.ndarray]]:
    """Return compression ratios, below/above-band masks, and the fraction of bytes in below/above-band chunks."""
    compress = zstandard.ZstdCompressor(rules.level).compress
    chunk_size = rules.chunk_bytes
    lengths = np.array([len(text) for text in texts])
    ratios = np.array(
        [len(compress(text)) / len(text) if text else np.nan for text in texts]
    )
    chunk_lengths, chunk_ratios = [], []
    for text, ratio in zip(texts, ratios, strict=True):
        for start in range(0, len(text), chunk_size):
            chunk = text[start : start + chunk_size]
            chunk_lengths.append(len(chunk))
            chunk_ratios.append(
                ratio if len(text) <= chunk_size else len(compress(chunk)) / len(chunk)
            )
    weights = np.array(chunk_lengths, np.int64)
    offsets = lengths_to_offsets(-(-lengths // chunk_size))
    outlier_masks = rules.outside(weights, np.array(chunk_ratios))
    outlier_fractions = [
        sum_segments(weights * mask, offsets) / lengths.clip(min=1)
        for mask in outlier_masks
    ]
    return ratios, rules.outside(lengths, ratios), outlier_fractions


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: EncodedWords) -> np.ndarray:
    """Count each text's words in repeated trigrams, first pruning trigrams whose leading bigram does not repeat."""
    doc_indices = words.owners
    vocab_size = len(words.vocabulary)
    starts = np.flatnonzero(doc_indices[2:] == doc_indices[:-2])
    ngram_ids = doc_indices[starts] * vocab_size + words.codes[starts]
    for step in (1, 2):
        keys = ngram_ids * vocab_size + words.codes[starts + step]
        _, ngram_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
        is_repeated = counts[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    covered = np.zeros(len(doc_indices), bool)
    covered[starts[:, None] + np.arange(3)] = True
    return sum_segments(covered, words.offsets)
