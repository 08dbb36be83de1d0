"""Byte-level BPE encoding and decoding with a pretrained rank file. Neither needs a shuffle.

Token ids are stored as little-endian unsigned 32-bit integers in a binary column, matching the training file layout.
"""

import base64
import copy
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from basketry.llm.kernels.batches import (
    concat_binary_runs,
    pack_token_ids,
    release_memory,
    split_array_by_bytes,
    unpacked_ids,
)
from basketry.llm.kernels.rank_queue import MergeTable
from basketry.llm.text import text_or_empty

# GPT-2 pre-tokenization pattern: contractions and runs of letters, digits, other symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_ENCODE_BATCH_BYTES = 12 << 20
_BYTES_AT_ONCE = 1 << 20


class BytePairCodec:
    """Byte-level BPE tokenizer defined by a pre-tokenization pattern and a vocabulary whose ranks are token ids."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        token_by_rank = {rank: token for token, rank in ranks.items()}
        tokens = [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)]
        self.size = len(tokens)
        self._tokens = pa.array(tokens, pa.binary())
        self._merges = MergeTable(tokens)
        self._pattern = pattern

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "BytePairCodec":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = (
            line.partition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, _, rank in lines}, pattern
        )

    def with_control_strings(self, special_tokens: Sequence[str]) -> "BytePairCodec":
        """Return a copy for decoding, with ``special_tokens`` appended to the vocabulary."""
        extended = copy.copy(self)
        extended.size = self.size + len(special_tokens)
        extended._tokens = pa.concat_arrays(
            [self._tokens, pa.array(special_tokens, pa.binary())]
        )
        return extended

    def encode(self, docs_df: DataFrame) -> DataFrame:
        """Replace the ``text`` column with its untruncated token ``ids`` and the token count ``n_tokens``.

        Special token strings are treated as ordinary text. Null or empty text has no tokens. Rows are encoded
        independently, so duplicates are preserved and empty input gives empty output. Other columns pass through.
        """
        encoded_df = _convert_to_binary_column(
            docs_df.withColumn("ids", text_or_empty()).drop("text"),
            "ids",
            self._encoded,
        )
        return encoded_df.withColumn(
            "n_tokens", (octet_length("ids") / 4).cast("bigint")
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``ids`` into a binary ``decoded`` column. Nulls give empty bytes, and unknown ids raise an error."""
        return _convert_to_binary_column(
            encoded_df.withColumn("decoded", coalesce("ids", lit(b""))),
            "decoded",
            self._decoded,
        )

    def encode_batch(self, texts: pa.Array) -> pa.ChunkedArray:
        """Encode an Arrow array of non-null texts. See `encode`."""
        return pa.chunked_array(self._encoded(texts), pa.binary())

    def decode_batch(self, packed_ids: pa.Array) -> pa.ChunkedArray:
        """Decode an Arrow array of non-null packed token ids. See `decode`."""
        return pa.chunked_array(self._decoded(packed_ids), pa.binary())

    def _encoded(self, texts: pa.Array) -> Iterator[pa.Array]:
        for block in split_array_by_bytes(texts, _ENCODE_BATCH_BYTES):
            yield from self._encode_block(block)
            release_memory()

    def _encode_block(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Encode a block of texts, dictionary-encoding the pre-tokens so that BPE runs once per distinct value."""
        pre_tokenize = regex.compile(self._pattern).findall
        chunks = []
        for text_chunk in split_array_by_bytes(texts, _BYTES_AT_ONCE):
            pre_tokens = pa.array(
                [pre_tokenize(text) for text in text_chunk.to_pylist()],
                pa.list_(pa.binary()),
            )
            chunks.append(
                (
                    pre_tokens.flatten().dictionary_encode(),
                    pc.list_value_length(pre_tokens).to_numpy(),
                )
            )
        unified = (
            pa.chunked_array([chunk.dictionary for chunk, _ in chunks])
            .combine_chunks()
            .dictionary_encode()
        )
        ids = self._ids_of_pre_tokens(unified.dictionary)
        offset = 0
        for chunk, lengths in chunks:
            yield concat_binary_runs(
                ids.take(unified.indices[offset:].take(chunk.indices)), lengths
            )
            offset += len(chunk.dictionary)

    def _ids_of_pre_tokens(self, pre_tokens: pa.Array) -> pa.Array:
        """Return packed token ids for each pre-token. Pre-tokens already in the vocabulary map directly to their id."""
        raw_bytes = np.frombuffer(
            concat_binary_runs(pre_tokens, [len(pre_tokens)])[0].as_buffer(), np.uint8
        )
        merged_ids = pack_token_ids(
            *self._merges.apply(raw_bytes, pc.binary_length(pre_tokens).to_numpy())
        )
        ranks = pc.index_in(pre_tokens, self._tokens)
        exact_match_ids = pack_token_ids(
            ranks.fill_null(0).to_numpy(), np.ones(len(pre_tokens), np.int64)
        )
        return pc.if_else(ranks.is_valid(), exact_match_ids, merged_ids)

    def _decoded(self, packed_ids: pa.Array) -> Iterator[pa.Array]:
        for ids, lengths in map(
            unpacked_ids, split_array_by_bytes(packed_ids, _BYTES_AT_ONCE)
        ):
            tokens = self._tokens.take(pa.array(ids, mask=ids >= self.size))
            if tokens.null_count:
                raise ValueError(
                    f"Token id {ids[pc.index(tokens.is_null(), True).as_py()]} is not in the vocabulary"
                )
            yield concat_binary_runs(tokens, lengths)


def _convert_to_binary_column(
    df: DataFrame, name: str, convert: Callable[[pa.Array], Iterator[pa.Array]]
) -> DataFrame:
    """Convert a column to binary with ``convert``, streaming each chunk of rows as soon as it is ready."""
    column_idx = df.columns.index(name)

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for values in convert(batch.column(column_idx)):
                yield batch.slice(offset, len(values)).set_column(
                    column_idx, name, values
                )
                offset += len(values)

    return df.mapInArrow(convert_batches, df.withColumn(name, lit(b"")).schema)
