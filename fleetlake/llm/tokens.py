"""Batch encoding of texts to token ids with the ``tokenizers`` library."""

import os
from collections.abc import Sequence
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fleetlake.llm.arrays import lengths_to_offsets, concat_ranges
from fleetlake.llm.words import split_words

# Each worker caches token ids per word, and clears the cache once it exceeds this many words (tens of megabytes).
REMEMBERED_WORDS = 2_000_000

# If this text gets the same ids whole as word by word, the tokenizer is assumed to encode all words independently.
WHITESPACE_PROBE = " One of\tthe  two,\n3 it's \r\n\x0b\x0cé. \n"


class Encoder:
    """Tokenizer wrapper that caches ids per word if the tokenizer drops whitespace, which is several times faster."""

    def __init__(self, definition: str):
        # A task has one core, so the tokenizer's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = self._ids([WHITESPACE_PROBE])[0] == list(
            chain.from_iterable(self._ids(WHITESPACE_PROBE.split()))
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets. No special tokens are added; nulls count as empty."""
        if not self.by_word:
            ids_per_text = [
                np.array(self._ids([text or ""])[0], np.uint32)
                for text in texts.to_pylist()
            ]
            return np.concatenate(ids_per_text), lengths_to_offsets(
                [len(ids) for ids in ids_per_text]
            )
        words = split_words(texts)
        if not len(words.codes):
            return self.ids[:0], words.offsets
        indices = self._learn(words.vocabulary)
        starts = lengths_to_offsets(self.lengths)[indices][words.codes]
        lengths = self.lengths[indices][words.codes]
        return (
            self.ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _ids(self, texts: Sequence[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _forget(self) -> None:
        self.words, self.lengths, self.ids = (
            pa.array([], pa.string()),
            np.zeros(0, np.int32),
            np.zeros(0, np.uint32),
        )

    def _learn(self, vocabulary: pa.Array) -> np.ndarray:
        """Encode and cache any new words, and return the cache index of each word in ``vocabulary``."""
        if len(self.words) > REMEMBERED_WORDS:
            self._forget()
        vocab_indices = pc.index_in(self.words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_hits = np.flatnonzero(vocab_indices >= 0)
        cache_indices[vocab_indices[cache_hits]] = cache_hits
        new_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))
        ids, lengths = [self.ids], [self.lengths]
        for batch in batched(new_words.to_numpy(zero_copy_only=False), 256):
            batch_ids = self._ids(batch)
            ids.append(np.fromiter(chain.from_iterable(batch_ids), np.uint32))
            lengths.append(np.fromiter(map(len, batch_ids), np.int32))
        self.words = pa.concat_arrays([self.words, new_words])
        self.ids, self.lengths = np.concatenate(ids), np.concatenate(lengths)
        return cache_indices


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON definition, cached on the worker across tasks."""
    return Encoder(definition)
