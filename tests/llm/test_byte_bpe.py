"""Tests for the rank queue against a reference BPE merge, and for the codec against tiktoken."""

import base64
import random
import struct
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from basketry.llm.byte_bpe import SPLIT_PATTERN, BytePairCodec
from basketry.llm.kernels.rank_queue import MergeTable, RankQueue
from basketry.llm.queries import load_byte_pair_codec
from basketry.llm.vocabulary import get_tokenizer_path
from basketry.plans.sizing import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)


def build_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = (
        line.split()
        for line in Path(get_tokenizer_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def reference_bpe_merge(content: bytes, tokens: list[bytes]) -> list[int]:
    parts = [bytes([byte]) for byte in content]
    while merges := [
        (tokens.index(a + b), i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in tokens
    ]:
        rank, pos = min(merges)
        parts[pos : pos + 2] = [tokens[rank]]
    return [tokens.index(part) for part in parts]


def test_queue_pops_lowest_rank_first():
    queue = RankQueue(300_000)
    ranks = np.array([299_999, 64, 4096, 0, 63, 64, 300_000, 262_144])
    queue.push(ranks, np.arange(len(ranks)))
    popped = [
        (rank, positions.tolist())
        for rank, positions in iter(lambda: queue.pop() if queue else None, None)
    ]
    assert popped == [
        (0, [3]),
        (63, [4]),
        (64, [1, 5]),
        (4096, [2]),
        (262_144, [7]),
        (299_999, [0]),
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, min_size=8),
    st.lists(st.text("ab", max_size=40)),
)
def test_merge_matches_reference_for_any_rank_order(merged_tokens, texts):
    tokens = [*(bytes([byte]) for byte in range(256)), *map(str.encode, merged_tokens)]
    content = np.frombuffer("".join(texts).encode(), np.uint8)
    ids, lengths = MergeTable(tokens).apply(
        content, np.array([len(text) for text in texts], np.int64)
    )
    expected = [reference_bpe_merge(text.encode(), tokens) for text in texts]
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        [len(text_ids) for text_ids in expected],
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    rng = random.Random(0)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((n, generate_text(n, 200)) for n in range(20)),
        (None, "He'll say: \"I'M <|endoftext|> 12345,6\"   \n\n  x  "),
        (
            30,
            "".join(rng.choices("ACGT", k=60_000))
            + " " * 3000
            + "=" * 5001
            + "".join(rng.choices("0123", k=9000)),
        ),
    ]
    codec = BytePairCodec.from_file(get_tokenizer_path(name))
    encode = build_tiktoken_encoding(name).encode_ordinary
    actual = codec.decode(codec.encode(documents(spark, rows, clashing=True)))
    expected = (
        (n, len(ids := encode(text or "")), packed(ids), (text or "").encode(), "mine")
        for n, text in rows
    )
    assert collect_sorted_rows(
        actual.select("doc_id", "n_tokens", "ids", "decoded", "key")
    ) == sort_rows(expected)


def test_encoding_matches_tiktoken_for_assigned_unicode_characters():
    chars = [
        char
        for char in map(chr, range(0x20000))
        if unicodedata.category(char) not in ("Cn", "Cs")
    ]
    texts = [f"a{char}'s  {char}1" for char in chars]
    expected = map(
        packed,
        map(build_tiktoken_encoding("byte_bpe_50k.tiktoken").encode_ordinary, texts),
    )
    actual = load_byte_pair_codec().encode_batch(pa.array(texts)).to_pylist()
    assert [
        text
        for text, actual_ids, expected_ids in zip(texts, actual, expected)
        if actual_ids != expected_ids
    ] == []


def test_multi_megabyte_pre_token_round_trips():
    codec = load_byte_pair_codec()
    text = "".join(random.Random(1).choices("etaoin", k=2_000_000))
    assert (
        codec.decode_batch(codec.encode_batch(pa.array([text])))[0].as_py()
        == text.encode()
    )


def test_decodes_null_ids_to_empty_bytes_and_partial_utf8_to_raw_bytes(spark):
    ids = create_local_df(spark, [(None,), (packed([127]),)], "ids binary")
    assert collect_sorted_rows(
        load_byte_pair_codec().decode(ids).select("decoded")
    ) == [(b"",), (b"\xc3",)]


@pytest.mark.parametrize("content", [packed([5, 50_256]), b"abc"])
def test_decode_rejects_invalid_token_ids(content):
    with pytest.raises(ValueError, match="Token id"):
        load_byte_pair_codec().decode_batch(pa.array([content]))


def test_empty_table(spark):
    assert load_byte_pair_codec().encode(documents(spark, [])).collect() == []
