from collections import defaultdict
from random import Random

import pytest

from fleetlake.llm import jobs
from fleetlake.llm.lines import apply_bitmaps, build_keep_bitmaps
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpora import (
    LOWER_ASCII,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sql_rows,
)


def brute_force_deduplicate_lines(texts, min_documents, keep_first, min_length):
    lines_by_doc = [(text or "").split("\n") for text in texts]
    occurrences = defaultdict(list)
    for doc_id, lines in enumerate(lines_by_doc):
        for position, line in enumerate(lines):
            occurrences[line.strip(" \t\n\x0b\x0c\r").translate(LOWER_ASCII)].append(
                (doc_id, position)
            )
    common = (
        group
        for key, group in occurrences.items()
        if len(key) >= min_length and len(dict(group)) >= min_documents
    )
    dropped = {occurrence for group in common for occurrence in group[keep_first:]}
    for doc_id, lines in enumerate(lines_by_doc):
        kept_lines = [
            line
            for position, line in enumerate(lines)
            if (doc_id, position) not in dropped
        ]
        yield doc_id, texts[doc_id] and "\n".join(kept_lines), len(lines), len(
            lines
        ) - len(kept_lines), "mine"


@pytest.mark.parametrize("settings", [(10, False, 1), (3, True, 4), (1, True, 1)])
def test_line_deduplication_matches_brute_force(spark, spread_out, settings):
    rng = Random(0)
    boilerplate = ["Home", " HOME\r", "home ", "Été", "éTÉ", "ÉTé", "", " ", "K", "k"]

    def generate_line():
        return (
            rng.choice(boilerplate)
            if rng.random() < 0.4
            else generate_text(rng, rng.randint(1, 2))
        )

    texts = [
        "\n".join(generate_line() for _ in range(count))
        for count in [20_000, *rng.choices(range(1, 9), k=60)]
    ]
    docs = documents(spark, texts + EDGE_CASE_TEXTS * 3)
    cleaned_df = apply_bitmaps(docs, build_keep_bitmaps(docs, *settings)).select(
        "doc_id", "text", "n_lines", "n_dropped", "cut"
    )
    assert_same_rows(
        cleaned_df,
        brute_force_deduplicate_lines(texts + EDGE_CASE_TEXTS * 3, *settings),
    )


def test_bitmaps_are_run_length_encoded_and_duplicate_ids_count_as_one_document(spark):
    docs = documents(
        spark,
        ["x\nx\na\nb\nx", "c\nx\nd", "c\nx\nd", "x\ne", "e"],
        [1, 2, 2, None, None],
    )
    bitmaps = build_keep_bitmaps(docs, min_documents=2, keep_first=False)
    expected_runs = [
        (1, [0, 2, 2, 1, 0]),
        (2, [1, 1, 1]),
        (None, [0, 1, 1]),
        (None, [1]),
    ]
    assert_same_rows(bitmaps.select("doc_id", "keep_runs"), expected_runs)
    expected_texts = [(1, "a\nb"), (2, "c\nd"), (2, "c\nd"), (None, "e"), (None, "e")]
    assert_same_rows(
        apply_bitmaps(docs, bitmaps).select("doc_id", "text"), expected_texts
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert collect_rows(apply_bitmaps(docs, build_keep_bitmaps(docs))) == []


def test_job_matches_reference_sql_without_python_udfs(spark, medium_dir):
    result = jobs.drop_shared_lines(spark, medium_dir)
    assert_same_rows(result, sql_rows(jobs.SHARED_LINES_SQL, medium_dir))
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert not any(
        keyword in get_physical_plan(result)
        for keyword in ("Python", "Arrow", "Pandas")
    )
