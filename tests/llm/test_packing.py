"""Test document chunking, and check sequence packing against sequential best-fit decreasing."""

import struct
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketry.llm.kernels.best_fit import plan_slots
from basketry.llm.kernels.wordwise import WordwiseEncoder
from basketry.llm.packing import assemble_sequences, split_into_chunks, pack
from basketry.llm.vocabulary import get_tokenizer_path
from basketry.plans.sizing import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted sequence lengths produced by best-fit decreasing bin packing."""
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        best_fit_length = max(
            (used for used in sequence_lengths if used + length <= capacity), default=0
        )
        if best_fit_length:
            sequence_lengths.remove(best_fit_length)
        sequence_lengths.append(best_fit_length + length)
    return sorted(sequence_lengths)


def get_validated_sequence_lengths(placements: list[tuple[int, int, int]]) -> list[int]:
    """Return sorted sequence lengths from ``(sequence_id, offset, length)`` rows, asserting no gaps or overlaps."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@given(st.lists(st.integers(1, 20), max_size=80))
def test_histogram_plan_matches_reference_best_fit(lengths):
    placements = [
        (
            run.first_sequence + n // run.per_sequence,
            run.first_offset + n % run.per_sequence * run.length,
            run.length,
        )
        for run in plan_slots(Counter(lengths), 20)
        for n in range(run.end_rank - run.first_rank)
    ]
    assert get_validated_sequence_lengths(placements) == reference_best_fit(lengths, 20)


def test_plan_stays_small_for_trillions_of_chunks():
    assert (
        len(
            list(
                plan_slots(
                    {length: 10**12 // length for length in range(1, 4097)}, 4096
                )
            )
        )
        < 100_000
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_match_full_text_tokenization(spark, name):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (None, "It's 12,5 ́%  ΟΔΟΣ <|endoftext|>a"),
        *((n, generate_text(n, n)) for n in range(80)),
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(token_ids), 64)):
            chunk = token_ids[start : start + 64]
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )
    chunks_df = split_into_chunks(
        documents(spark, rows, clashing=True),
        get_tokenizer_path(name),
        end_id=1,
        capacity=64,
    )
    assert collect_sorted_rows(chunks_df) == sort_rows(expected)


@pytest.mark.parametrize("remembered_bytes", [0, 3000, 1 << 20])
def test_word_cache_does_not_change_token_ids(monkeypatch, remembered_bytes):
    monkeypatch.setattr(
        "basketry.llm.kernels.wordwise._REMEMBERED_BYTES", remembered_bytes
    )
    monkeypatch.setattr("basketry.llm.kernels.wordwise._BYTES_AT_ONCE", 300)
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    encoder = WordwiseEncoder(tokenizer.to_str())
    for seed in (0, 5, 0, 10):
        texts = ["", *(generate_text(seed + n, 30) for n in range(5))]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        token_ids, lengths = (
            np.concatenate(batches).tolist()
            for batches in zip(*encoder.encode(pa.array(texts)))
        )
        assert (token_ids, lengths) == (sum(expected, []), list(map(len, expected)))


def test_packing_matches_best_fit_with_skewed_lengths(spark, either_plan):
    rows = [(n, 0, 7 if n % 3 == 0 else n * n % 50 + 1) for n in range(600)] + [
        (None, None, 9),
        (None, None, 9),
    ]
    packed_df = pack(
        with_conflicting_columns(create_local_df(spark, rows, PIECE_SCHEMA)), 50
    )
    assert collect_sorted_rows(
        packed_df.select("doc_id", "piece", "length", "lane", "row")
    ) == sort_rows((*row, "mine", "mine") for row in rows)
    placements = collect_sorted_rows(
        packed_df.select("sequence_id", "offset", "length")
    )
    assert get_validated_sequence_lengths(placements) == reference_best_fit(
        [length for *_, length in rows], 50
    )


def test_chunks_with_invalid_lengths_are_unassigned(spark):
    packed_df = pack(
        create_local_df(
            spark, [(1, 0, None), (2, 0, 0), (3, 0, 11), (4, 0, 10)], PIECE_SCHEMA
        ),
        10,
    )
    assert collect_sorted_rows(packed_df.drop("piece", "length")) == [
        (1, None, None),
        (2, None, None),
        (3, None, None),
        (4, 0, 0),
    ]


def test_sequences_contain_each_chunk_at_its_offset(spark):
    docs_df = documents(spark, [(n, generate_text(n, 3 * n)) for n in range(30)])
    packed_df = pack(
        split_into_chunks(docs_df, get_tokenizer_path("word_bpe_49k.json"), 1, 100), 100
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_df.collect():
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert (row.doc_id, row.offset) in zip(sequence.doc_ids, sequence.offsets)


def test_empty_table(spark):
    assert (
        pack(
            split_into_chunks(
                documents(spark, []), get_tokenizer_path("word_bpe_49k.json"), 1
            )
        ).collect()
        == []
    )
