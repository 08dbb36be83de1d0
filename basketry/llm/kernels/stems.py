"""Extract word-stem features from texts as sparse matrices."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketry.kernels.arrays import encode
from basketry.llm.kernels.batches import split_words

# Stems are word prefixes of these lengths. Words get a trailing space, so a stem that includes it marks the word's end.
_STEM_LENGTHS = (3, 4, 5, 6, 7, 8, 10, 32)
# Text length, in words, at which a single occurrence of a stem gets half the maximum weight.
_PASSAGE_WORDS = 200


class SparseMatrix(NamedTuple):
    """A sparse matrix with ``n_rows`` rows, in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)


class StemCounts:
    """Stem counts for a batch of texts, with words lowercased and stripped of surrounding punctuation."""

    def __init__(self, texts: pa.Array):
        raw_words, codes, self._n_words = split_words(texts)
        words = pc.utf8_trim(
            pc.utf8_lower(raw_words), _get_punctuation_chars()
        ).dictionary_encode()
        self._words = pc.binary_join_element_wise(
            words.dictionary.cast(pa.string()), "", " "
        )
        self._codes = words.indices.to_numpy()[codes]
        self._rows = np.repeat(np.arange(len(texts)), self._n_words)

    def document_frequencies(self) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield the distinct stems and their document frequencies for each stem length."""
        for stems in self._stems():
            unique_stems = pc.unique(stems.drop_null())
            yield unique_stems, np.bincount(
                self._occurrences(stems, unique_stems)[1], minlength=len(unique_stems)
            )

    def features(self, vocabulary: pa.Array) -> SparseMatrix:
        """Return each vocabulary stem's term frequency per text, scaled from 0 to 1 with BM25-style saturation."""
        occurrences = [self._occurrences(stems, vocabulary) for stems in self._stems()]
        rows, columns, counts = map(np.concatenate, zip(*occurrences))
        return SparseMatrix(
            rows,
            columns,
            counts / (counts + self._n_words[rows] / _PASSAGE_WORDS),
            len(self._n_words),
        )

    def _stems(self) -> Iterator[pa.Array]:
        lengths = pc.utf8_length(self._words)
        for prev_length, length in zip((1, *_STEM_LENGTHS), _STEM_LENGTHS):
            yield pc.if_else(
                pc.greater(lengths, prev_length),
                pc.utf8_slice_codeunits(self._words, 0, length),
                None,
            )

    def _occurrences(
        self, stems: pa.Array, vocabulary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        columns = encode(stems, vocabulary)[self._codes]
        in_vocab_idx = np.flatnonzero(columns >= 0)
        packed_coords, counts = np.unique(
            self._rows[in_vocab_idx] << 32 | columns[in_vocab_idx], return_counts=True
        )
        return packed_coords >> 32, packed_coords & 0xFFFFFFFF, counts


def _get_punctuation_chars() -> str:
    """Return the non-alphanumeric characters in Latin-1 (from U+0021) and the Unicode General Punctuation block."""
    return "".join(
        char
        for char in map(chr, [*range(0x21, 0x100), *range(0x2000, 0x2070)])
        if not char.isalnum()
    )
