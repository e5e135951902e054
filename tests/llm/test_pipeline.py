from random import Random

import pytest

import corpus_pipeline
from fleetlake.session import create_small_df, materialize
from tests.comparing import collect_rows
from tests.llm.corpora import (
    DOCUMENT_COLUMNS,
    EDGE_CASE_TEXTS,
    generate_text,
    with_colliding_columns,
    words_of,
)


def test_each_stage_transforms_output_of_previous_stage(spark, tmp_path):
    rng = Random(0)
    banner = generate_text(rng, 12)
    original = generate_text(rng, 300)
    high_quality = [
        generate_text(rng, rng.randint(60, 200)) + f"\n{banner}" * (i % 5 == 0)
        for i in range(300)
    ]
    duplicates = [original, original, f"{original} more"]
    # Synthetic low-quality documents.
    low_quality = [
        " ".join(f"{word.upper()}!!" for word in generate_text(rng, 80).split())
        for _ in range(80)
    ]
    texts = [
        *high_quality,
        *duplicates,
        generate_text(rng, 30_000),
        *EDGE_CASE_TEXTS,
        *low_quality,
    ]
    metadata = [
        (rng.choice(["en", "de", None]), rng.choice(["src0", "src1", None]))
        for _ in texts
    ]
    rows = [
        (doc_id, text, *metadata[doc_id], text and len(text) or None)
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[1], (None, generate_text(rng, 90), "en", "src0", None)]
    labels = [
        (doc_id, int(text not in low_quality)) for doc_id, text in enumerate(texts)
    ]
    create_small_df(spark, labels, "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )

    results = [
        with_colliding_columns(
            create_small_df(spark, rows, DOCUMENT_COLUMNS).coalesce(2)
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    assert {value for row in collect_rows(results[-2]) for value in row[5:]} == {"mine"}
    filtered, cleaned, deduped, mixed = (
        dict(collect_rows(df.select("doc_id", "text"))) for df in results[1:-1]
    )

    assert set(high_quality + duplicates) <= set(filtered.values()) and not set(
        low_quality
    ) & set(filtered.values())
    assert cleaned == {
        doc_id: text and text.removesuffix(f"\n{banner}") if doc_id else text
        for doc_id, text in filtered.items()
    }
    assert results[2].where("n_chars != length(text)").isEmpty()
    assert cleaned.keys() - deduped.keys() >= {301, 302} and deduped.keys() >= {
        None,
        *range(301),
    }
    assert mixed.items() < deduped.items()
    assert sum(len(words_of(text)) for text in mixed.values()) > 0.75 * sum(
        map(len, map(words_of, deduped.values()))
    )
    assert {row.doc_id for row in results[-1].collect()} == mixed.keys()


@pytest.mark.parametrize("rows", [[], [(None,) * 5]], ids=["empty", "all_null"])
def test_corpus_without_words_produces_no_sequences(spark, tmp_path, rows):
    create_small_df(spark, rows, DOCUMENT_COLUMNS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_small_df(spark, [], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
