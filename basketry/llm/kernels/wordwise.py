"""Run a pretrained tokenizer once per distinct word instead of on every occurrence."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Encoding, Tokenizer

from basketry.kernels.arrays import encode
from basketry.llm.kernels.batches import (
    concat_binary_runs,
    pack_token_ids,
    release_memory,
    split_words,
    split_array_by_bytes,
    unpacked_ids,
)

_WORDS_PER_CALL = 256
_BYTES_AT_ONCE = 2 << 20
_REMEMBERED_BYTES = 64 << 20
_SPACING_PROBE = " It's  a\tprobe,\n\nof 12 34 Spaced words. "


class WordwiseEncoder:
    """Wraps a ``tokenizers`` tokenizer with a size-limited cache of token IDs per word.

    Word-by-word encoding requires a tokenizer that discards whitespace. Others fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._drops_spaces = (
            self._encoding(_SPACING_PROBE).ids
            == self._encoding(_SPACING_PROBE.split()).ids
        )
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield token IDs and per-text token counts for each batch of texts. No special tokens are added."""
        if not self._drops_spaces:
            for batch in split_array_by_bytes(texts, _BYTES_AT_ONCE):
                encoded = [
                    np.array(self._encoding(text.as_py()).ids, np.uint32)
                    for text in batch
                ]
                yield np.concatenate(encoded), np.array([len(ids) for ids in encoded])
            return

        word_batches = [
            split_words(batch.cast(pa.string()))
            for batch in split_array_by_bytes(texts, _BYTES_AT_ONCE)
        ]
        ids, indices = self._lookup([words for words, *_ in word_batches])
        release_memory()
        for words, codes, n_words in word_batches:
            yield unpacked_ids(concat_binary_runs(ids.take(indices[codes]), n_words))
            indices = indices[len(words) :]

    def _lookup(self, word_lists: list[pa.Array]) -> tuple[pa.Array, np.ndarray]:
        """Return the packed token IDs of cached and new words, and each input word's index into that array."""
        dict_encoded = pa.chunked_array(word_lists).dictionary_encode().combine_chunks()
        release_memory()
        # Build the hash table on the input words, which are fewer, and probe it with the cached words.
        indices = np.full(len(dict_encoded.dictionary) + 1, -1, np.int32)
        indices[encode(self._words, dict_encoded.dictionary)] = np.arange(
            len(self._words), dtype=np.int32
        )
        misses = np.flatnonzero(indices[:-1] < 0)
        indices[misses], new_words = len(self._words) + np.arange(
            len(misses)
        ), dict_encoded.dictionary.take(misses)
        release_memory()

        word_batches = (
            new_words.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(misses), _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays([self._ids, *map(self._ids_of_words, word_batches)])
        if ids.nbytes + self._words.nbytes + new_words.nbytes <= _REMEMBERED_BYTES:
            self._ids = ids
            self._words = pa.concat_arrays([self._words, new_words])
        return ids, indices[dict_encoded.indices.to_numpy()]

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        encoding = self._encoding(words.to_pylist())
        return pack_token_ids(
            encoding.ids,
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words)),
        )

    def _encoding(self, sequence: str | list[str]) -> Encoding:
        return self._tokenizer.encode(
            sequence,
            is_pretokenized=isinstance(sequence, list),
            add_special_tokens=False,
        )
