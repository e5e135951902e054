import base64
from collections import Counter
from random import Random

import numpy as np
import pytest

from fleetlake.llm import jobs
from fleetlake.llm.compression import (
    CompressionRules,
    fit_ratio_bands,
    evaluate_compression_rules,
)
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, words_of


def brute_force_stats(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = sum(char in "#*$%&|<>" for char in text or ""), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


@pytest.mark.parametrize("count", [0, 1, 300])
def test_text_stats_match_brute_force(spark, count):
    rng = Random(0)
    alphabet = [*"aaAb é#<", " ", " ", "\n", "\n", "\r", " "]
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(600))) for _ in range(count)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(rng, 50_000),
        *random_texts,
    ][:count]
    result_df = evaluate_compression_rules(documents(spark, texts, [None] * count))
    columns = "text n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    assert_same_rows(
        result_df.select(columns), [(text, *brute_force_stats(text)) for text in texts]
    )


def test_rules_report_rejection_reasons_and_keep_short_and_long_prose(spark):
    rng = Random(1)

    def generate_noise(count):
        """Generate Base85-encoded random bytes."""
        return " ".join(
            base64.b85encode(rng.randbytes(24)).decode() for _ in range(count)
        )

    def generate_log(count):
        return " ".join(
            f"/srv/shop/catalogue/pictures/item-{i}.png" for i in range(count)
        )

    cases = {generate_text(rng, count): None for count in (60, 200, 1000, 30_000)} | {
        generate_text(rng, 49): "few_words",
        " ".join([generate_text(rng, 40)] * 2): "repeated_words",
        generate_log(300): "repetitive",
        generate_noise(200): "incompressible",
        f"{generate_log(300)} {generate_noise(400)}": "stray_chunks",
        f"{generate_text(rng, 3000)} {generate_log(250)}": "stray_chunks",
        f"{generate_text(rng, 9000)} {generate_log(100)}": None,
    }
    result_df = evaluate_compression_rules(documents(spark, list(cases))).select(
        "doc_id", "reason", "kept"
    )
    assert_same_rows(
        result_df,
        [(i, reason, reason is None) for i, reason in enumerate(cases.values())],
    )


def test_job_rejects_compression_ratio_outliers_despite_many_duplicates(
    spark, tmp_path
):
    rng = Random(2)
    good_texts = [generate_text(rng, rng.randint(900, 1200)) for _ in range(80)]
    good_texts += [good_texts[0]] * 300 + [
        generate_text(rng, 60),
        generate_text(rng, 30_000),
    ]
    # Synthetic spam: prose with symbols appended to every word.
    spam_texts = [
        " ".join(f"{word}$$$" for word in generate_text(rng, 700).split())
        for _ in range(4)
    ]
    docs = documents(spark, good_texts + spam_texts).select("doc_id", "text")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert evaluate_compression_rules(docs).where("NOT kept").count() == 0
    rejected_df = (
        jobs.apply_compression_rules(spark, str(tmp_path))
        .where("NOT kept")
        .select("doc_id", "reason")
    )
    assert_same_rows(
        rejected_df,
        [(len(good_texts) + i, "repetitive") for i in range(len(spam_texts))],
    )


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_fit_keeps_default_bands_with_too_few_documents(spark, texts):
    assert np.array(fit_ratio_bands(documents(spark, texts)).bands) == pytest.approx(
        np.array(CompressionRules().bands)
    )


def test_job_keeps_good_documents_without_shuffling(spark, medium_dir):
    result_df = jobs.apply_compression_rules(spark, medium_dir)
    good_df = result_df.join(
        jobs.read_table(spark, medium_dir, "labels"), "doc_id"
    ).where("quality = 1 AND NOT base_failed")
    assert {row.kept for row in good_df.collect()} == {True}
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("measured(") == 1
    )
