import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlake.llm.arrays import lengths_to_offsets, pack_arrays, unpack_arrays
from fleetlake.llm.buckets import decode_cells, encode_cells
from fleetlake.llm.words import iter_chunk_slices, hash_words, split_words
from tests.llm.corpora import words_of

PARTS = st.sampled_from(
    [*"ab\x00\x08\x0e\x1c\x85 \t\n\x0b\x0c\ré😀 ", "a" * 7, "a" * 28]
)
TEXTS = st.lists(st.none() | st.lists(PARTS, max_size=30).map("".join), max_size=8)

examples = settings(database=None, deadline=None, derandomize=True)


@examples
@given(TEXTS)
def test_split_words_and_hash_words_agree_without_hash_collisions(texts):
    sliced = pa.array(["before", *texts], pa.string())[1:]
    expected = list(map(words_of, texts))
    words = split_words(sliced)
    hashed = hash_words(sliced)
    flat = [word for doc in expected for word in doc]
    assert words.counts.tolist() == hashed.counts.tolist() == list(map(len, expected))
    assert words.vocabulary.take(words.codes).to_pylist() == flat
    assert (
        len(set(flat))
        == len(set(hashed.hashes))
        == len(set(zip(flat, hashed.hashes, strict=True)))
    )


@examples
@given(TEXTS)
def test_chunks_cover_each_text_once_and_only_single_text_chunks_exceed_limit(texts):
    chunks = [
        texts[chunk] for chunk in iter_chunk_slices(pa.array(texts, pa.string()), 50)
    ]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(
        len(chunk) == 1 or len("".join(filter(None, chunk)).encode()) <= 50
        for chunk in chunks
    )


@examples
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1))), st.integers(1, 7))
def test_packed_integers_round_trip(int_lists, width):
    arrays = [np.array(int_list, np.int64) for int_list in int_lists]
    assert [
        array.tolist() for array in unpack_arrays(pack_arrays(*arrays))
    ] == int_lists
    flat = np.concatenate([np.zeros(0, np.int64), *arrays])
    offsets = lengths_to_offsets(list(map(len, int_lists)))
    cells = encode_cells(flat, offsets, width)
    decoded_values, decoded_offsets = decode_cells(
        pa.chunked_array([cells[:1], cells[1:]]), width
    )
    assert (decoded_values == flat % 256**width).all() and (
        decoded_offsets == offsets
    ).all()
