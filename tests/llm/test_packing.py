import os
import zlib
from collections import defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fleetlake.llm import jobs, tokens
from fleetlake.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_examples,
    place,
)
from fleetlake.session import create_small_df
from tests.comparing import get_physical_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_colliding_columns,
)


def tokenizer_file(name=jobs.TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def unpack_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def group_pieces(pieces, key_col, offset_col):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        groups[piece[key_col]].append(piece)
    for group in groups.values():
        assert [piece[offset_col] for piece in group] == [
            0,
            *accumulate(piece.length for piece in group),
        ][:-1]
    return groups


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_instruction_packing_round_trips_and_respects_all_limits(spark, name):
    rng = Random(0)
    limits = SequenceLimits(96, 4, 48)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    # Synthetic prompts and answers.
    pairs = [
        (generate_text(rng, rng.randrange(30)), generate_text(rng, rng.randrange(20)))
        for _ in range(300)
    ]
    pairs += [
        *zip(EDGE_CASE_TEXTS, reversed(EDGE_CASE_TEXTS), strict=True),
        *[("same", "tie")] * 20,
    ]
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    examples = with_colliding_columns(
        create_small_df(
            spark, rows, "doc_id long, question string, text string"
        ).coalesce(2)
    )
    packed_df = pack_examples(
        examples, tokenizer_file(name), 1, limits, prompt="question"
    )
    pieces = packed_df.collect()

    by_example = group_pieces(pieces, "doc_id", "start")
    for doc_id, pair in enumerate(pairs):
        prompt, answer = (
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in pair
        )
        assert [
            token
            for piece in by_example[doc_id]
            for token in unpack_token_ids(piece.ids)
        ] == [*prompt, *answer, 1]
        assert sum(piece.loss_tokens for piece in by_example[doc_id]) == len(answer) + 1
        assert (len(by_example[doc_id]) == 1) == (
            len(prompt + answer) < 96 and len(answer) < 48
        )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 96, pad_id=70_000).collect()
    }
    for sequence_id, group in group_pieces(pieces, "sequence_id", "offset").items():
        ids = [token for piece in group for token in unpack_token_ids(piece.ids)]
        assert (
            len(ids) <= 96
            and len(group) <= 4
            and sum(piece.loss_tokens for piece in group) <= 48
        )
        assert unpack_token_ids(sequences[sequence_id].ids) == ids + [70_000] * (
            96 - len(ids)
        )
        assert [segment.doc_id for segment in sequences[sequence_id].segments] == [
            piece.doc_id for piece in group
        ]


def test_pairs_pieces_with_complementary_loss_token_counts():
    sequence_ids, _ = place(
        np.array([50, 50, 50, 50]), np.array([45, 45, 5, 5]), SequenceLimits(100, 8, 50)
    )
    assert sequence_ids.tolist() == [0, 1, 0, 1]


def test_null_and_duplicate_ids_are_packed_and_empty_input_returns_no_rows(spark):
    pieces = pack_examples(
        documents(spark, ["a", "a", None], [7, 7, None]), tokenizer_file(), 1
    )
    assert sorted(collect_rows(pieces.select("length", "doc_id")), key=str) == [
        (1, None),
        (2, 7),
        (2, 7),
    ]
    assert collect_rows(pack_examples(documents(spark, []), tokenizer_file(), 1)) == []


def test_encoder_returns_same_ids_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 150)
    encoder = tokens.Encoder(Tokenizer.from_file(tokenizer_file()).to_str())
    rng = Random(1)
    for text in (generate_text(rng, 100) for _ in range(10)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == encoder.tokenizer.encode(text).ids
        )
    assert encoder.by_word and len(encoder.words) <= 250


def test_job_packs_efficiently_without_shuffle(spark, medium_dir):
    result = jobs.pack_documents(spark, medium_dir)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    pieces = result.collect()
    by_document = group_pieces(pieces, "doc_id", "start")
    for doc_id, text in collect_rows(
        jobs.read_table(spark, medium_dir, "documents").select("doc_id", "text")
    ):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        assert sum(piece.length for piece in by_document[doc_id]) == len(ids)
        for piece in by_document[doc_id]:
            assert (piece.ids_crc32, piece.doc_tokens) == (
                zlib.crc32(ids[piece.start :][: piece.length]),
                len(ids),
            )
    assert sum(piece.length for piece in pieces) > 0.99 * 2048 * len(
        group_pieces(pieces, "sequence_id", "offset")
    )
    assert "Exchange" not in get_physical_plan(result)
