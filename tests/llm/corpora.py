"""Synthetic test documents and pure Python reference implementations of the tokenization rules."""

import re
import string
from collections.abc import Iterable, Sequence
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.session import create_small_df
from tests.comparing import collect_rows

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Tokenization edge cases: no words, unusual whitespace, non-ASCII letters and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "\n\n",
    "one",
    "ONE two",
    " one\ttwo ",
    "a b c\x1cd\x85e",
    "Été İ K Σ 😀 é",
    "été İ K Σ 😀 é",
    "nul\x00inside <|endoftext|> it's 12,5",
    "x" * 20_000,
]

# Column names that the operators use internally or in their output.
COLLIDING_COLUMN_NAMES = (
    "score predicted label node path row cut whole tokens epoch n_lines n_dropped position target ids kept domain "
    "component_id _key_hash"
).split()


def generate_text(rng: Random, num_words: int) -> str:
    """Generate synthetic text with a Zipf-like word frequency distribution."""
    syllables = "ta ri mo ne ku sha len dor vi po es an gu fel bi zo".split()
    ranks = (int(6000 ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit, 16)] for digit in f"{rank:x}") for rank in ranks
    )


def words_of(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_ASCII if lower else {})
    )


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame coalesced to three partitions, with extra columns to test name collisions."""
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return with_colliding_columns(
        create_small_df(spark, rows, "doc_id long, text string").coalesce(3)
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("mine")
            for name in [*COLLIDING_COLUMN_NAMES, "a.b"]
            if name not in df.columns
        }
    )


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        return node if parent[node] == node else find_root(parent[node])

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
        )
        return collect_rows(connection.sql(sql).to_arrow_table())
