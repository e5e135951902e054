"""Main text extraction from web pages with a BiLSTM block labeller (after Leonhardt, Anand and Khosla, WWW 2020)."""

from collections import Counter
from collections.abc import Sequence
from itertools import chain, compress
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from fleetlake.llm.html_blocks import (
    TRAIT_BITS,
    BOILERPLATE_MASK,
    TRAITS,
    Block,
    parse_leaf_blocks,
)
from fleetlake.llm.layouts import STOCK_PHRASES, SyntheticPage
from fleetlake.llm.learning import Adam, sample_by_hash
from fleetlake.llm.recurrent import BiLstm
from fleetlake.llm.tasks import Columns, with_text_metrics
from fleetlake.llm.words import hash_words

WORD_BUCKETS = 64
EMBEDDING, HIDDEN = 32, 16

# Training batch size in pages, and maximum sequence length in blocks. Longer pages are randomly cropped.
PAGES_PER_STEP, BLOCKS_PER_STRETCH = 32, 48

type LabelledPage = tuple[list[Block], list[bool]]


def fit_labeller(
    pages_df: DataFrame,
    truth: str | None = None,
    max_pages: int = 300,
    max_page_bytes: int = 1 << 18,
    layouts: int = 1500,
    steps: int = 400,
    seed: int = 0,
) -> BiLstm:
    """Train on up to ``max_pages`` pages of at most ``max_page_bytes`` each, plus ``layouts`` synthetic pages.

    ``truth`` names a column of ground-truth main text, one block per line. Pages without it are labelled from the
    article markup in their ``html``, if any. Synthetic pages reuse the sampled text, including from unlabelled pages.
    """
    truth_col = (
        (F.lit(None) if truth is None else F.col(truth)).cast("string").alias("truth")
    )
    keyed_df = pages_df.select(
        F.col("html").cast("string").alias("html"),
        truth_col,
        F.xxhash64("page_id", "html").alias("key"),
    )
    sample = sample_by_hash(
        keyed_df.where(F.octet_length("html") <= max_page_bytes), "key", max_pages, seed
    )
    parsed = [
        (parse_leaf_blocks(row["html"]), row["truth"]) for row in sample.to_pylist()
    ]
    labelled = [
        (
            _label_by_markup(page)
            if main_text is None
            else _label_by_text(page, set(main_text.split("\n")))
        )
        for page, main_text in parsed
    ]

    rng = Random(seed)
    texts = [
        block.text
        for blocks, _ in parsed
        for block in blocks
        if not block.traits & (BOILERPLATE_MASK | TRAIT_BITS["link"])
    ]
    texts = list(dict.fromkeys(texts)) + _generate_filler_paragraphs(layouts // 5, rng)
    synthetic_layouts = (SyntheticPage(texts, rng) for _ in range(layouts))
    examples = [page for page in labelled if any(page[1])]
    return _train(
        examples
        + [
            _label_by_text(parse_leaf_blocks(layout.page()), layout.main)
            for layout in synthetic_layouts
        ],
        steps,
        seed,
    )


def extract_main_text(pages_df: DataFrame, labeller: BiLstm) -> DataFrame:
    """Add ``text``, ``n_chars``, ``n_blocks`` and ``n_kept_blocks``, replacing columns with the same names.

    ``text`` holds the blocks of the full ``html`` labelled as main content, in page order, one per line. A line break
    ends a block. Each row is processed using only its HTML; null, empty or textless pages yield an empty string.
    """

    def extract_batch(html_batch: pa.Array) -> Columns:
        parsed = [parse_leaf_blocks(page or "") for page in html_batch.to_pylist()]
        lengths = np.array([len(blocks) for blocks in parsed])
        predictions = np.split(
            labeller.logits(_extract_features(parsed), lengths) > 0,
            lengths_to_offsets(lengths)[1:-1],
        )
        main_blocks = [
            [block.text for block in compress(*page)]
            for page in zip(parsed, predictions, strict=True)
        ]
        texts = list(map("\n".join, main_blocks))
        metrics = {
            "n_chars": list(map(len, texts)),
            "n_blocks": lengths,
            "n_kept_blocks": list(map(len, main_blocks)),
        }
        return {"text": texts, **metrics}

    return with_text_metrics(
        pages_df,
        "html",
        extract_batch,
        "text string, n_chars long, n_blocks long, n_kept_blocks long",
    )


def _label_by_text(blocks: list[Block], main_texts: set[str]) -> LabelledPage:
    return blocks, [block.text in main_texts for block in blocks]


def _label_by_markup(blocks: list[Block]) -> LabelledPage:
    """Label an article's non-boilerplate blocks, and the headline in its header, as main content."""

    def is_main_content(traits: int) -> bool:
        boilerplate_mask = (
            BOILERPLATE_MASK & ~TRAIT_BITS["header"]
            if traits & TRAIT_BITS["headline"]
            else BOILERPLATE_MASK
        )
        return bool(traits & TRAIT_BITS["article"]) and not traits & boilerplate_mask

    return blocks, [is_main_content(block.traits) for block in blocks]


def _generate_filler_paragraphs(count: int, rng: Random) -> list[str]:
    """Generate random paragraphs so that synthetic pages can be filled even if the sample has little text."""
    letters = [
        char
        for char in "".join(chain(*STOCK_PHRASES.values())).lower()
        if char.isalpha() or char == " "
    ]
    random_texts = (
        "".join(rng.choices(letters, k=int(2 ** rng.uniform(4, 10))))
        for _ in range(count + 1)
    )
    return [" ".join(text.split()).capitalize() + "." for text in random_texts]


def _extract_features(pages: Sequence[list[Block]]) -> np.ndarray:
    """Build one feature row per block: tag path traits, text statistics, DOM position and a hashed bag of words."""
    blocks = list(chain.from_iterable(pages))
    traits = np.array([block.traits for block in blocks], np.int64)
    path_flags = traits[:, None] >> np.arange(len(TRAITS)) & 1
    is_boilerplate = (traits & BOILERPLATE_MASK) > 0
    page_indices = lengths_to_segment_ids([len(page) for page in pages])
    page_has_trait = [
        np.bincount(
            page_indices,
            ((traits & TRAIT_BITS[trait]) > 0) & ~is_boilerplate,
            len(pages),
        )[page_indices]
        > 0
        for trait in ("article", "main")
    ]
    log_lengths = np.log1p([min(len(block.text), 2000) for block in blocks]) / 2 - 2
    block_stats = [
        (block.text[-1] in ".!?", block.link_share, block.left, block.entered)
        for block in blocks
    ]
    text_fractions = list(
        chain.from_iterable(map(_compute_container_text_fractions, pages))
    )
    dense = np.column_stack(
        [
            path_flags,
            2 * is_boilerplate,
            *page_has_trait,
            log_lengths,
            np.minimum(np.reshape(block_stats, (-1, 4)), 3),
            text_fractions,
        ]
    )

    words = hash_words(
        pc.ascii_lower(pa.array([block.text for block in blocks], pa.string()))
    )
    buckets = (words.hashes % WORD_BUCKETS).astype(np.int64)
    term_freqs = np.bincount(
        words.owners * WORD_BUCKETS + buckets, minlength=len(blocks) * WORD_BUCKETS
    )
    term_freqs = term_freqs.reshape(-1, WORD_BUCKETS).astype(np.float32) / (
        words.counts[:, None] + 4
    ).astype(np.float32)
    return np.hstack([dense.astype(np.float32), term_freqs.clip(max=0.2)])


def _compute_container_text_fractions(blocks: list[Block]) -> list[float]:
    """Return, for each block, the fraction of the page's non-link text that is directly in the same container."""
    container_lengths: Counter[int] = Counter()
    for block in blocks:
        container_lengths[block.container] += len(block.text) * (1 - block.link_share)
    total = container_lengths.total() + 1
    return [container_lengths[block.container] / total for block in blocks]


def _train(examples: list[LabelledPage], steps: int, seed: int) -> BiLstm:
    pages, labels = zip(*(page for page in examples if page[0]), strict=True)
    features = _extract_features(pages)
    targets = np.concatenate(labels).astype(np.float32)
    lengths = np.array([len(blocks) for blocks in pages])
    rng = np.random.default_rng(seed)
    offsets = lengths_to_offsets(lengths)
    model = BiLstm(features.shape[1], EMBEDDING, HIDDEN, rng)
    optimizer = Adam(model.weights, rate=0.02, decay=0.05, steps=steps)
    for batch in rng.integers(len(pages), size=(steps, PAGES_PER_STEP)):
        seq_lengths = np.minimum(lengths[batch], BLOCKS_PER_STRETCH)
        row_indices = concat_ranges(
            offsets[batch] + rng.integers(lengths[batch] - seq_lengths + 1), seq_lengths
        )
        optimizer.step(
            model.gradients(features[row_indices], seq_lengths, targets[row_indices])
        )
    return model
