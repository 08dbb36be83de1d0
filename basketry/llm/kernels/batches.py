"""Utilities for rebatching Arrow data and converting between Arrow columns and flat arrays."""

import ctypes
import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(
    values: pa.Array | np.ndarray, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Build a list array from flat values and per-row lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def pack_token_ids(ids: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Pack each row's token ids into a binary value of little-endian unsigned 32-bit integers."""
    offsets = pa.array(4 * lengths_to_offsets(lengths), pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(ids, "<u4"))
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, data_buffer]
    )


def unpacked_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of `pack_token_ids` into flat token ids and per-row lengths."""
    byte_lengths = pc.binary_length(packed).to_numpy()
    if (byte_lengths % 4).any():
        raise ValueError("Token ids take four bytes each")
    return (
        np.frombuffer(concat_binary_runs(packed, [len(packed)])[0].as_buffer(), "<u4"),
        byte_lengths // 4,
    )


def concat_binary_runs(
    parts: pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.BinaryArray:
    """Concatenate each consecutive run of byte strings into one binary value."""
    return pc.binary_join(to_list_array(parts.cast(pa.binary()), lengths), b"")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return the vocabulary, each word's index in it, and per-text word counts."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces empty strings, which must be dropped.
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    return (
        encoded.dictionary,
        np.delete(codes, empty_indices),
        np.diff(offsets - np.searchsorted(empty_indices, offsets)),
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by integer keys so that no group spans multiple batches."""
    remainder = None
    for batch in filter(len, batches):
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        last_group_start = find_run_starts(*(batch[key].to_numpy() for key in keys))[-1]
        if last_group_start:
            yield batch.slice(0, last_group_start)
        remainder = batch.slice(last_group_start)
    if remainder is not None:
        yield remainder


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch by ``text`` size, ending each batch with the row that reaches or exceeds ``target_bytes``."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        while len(batch):
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + 16, dtype=np.int64
            )
            n_rows = min(
                len(batch), np.searchsorted(cumulative_bytes, remaining_bytes) + 1
            )
            buffered.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            remaining_bytes = remaining_bytes - cumulative_bytes[n_rows - 1]
            if remaining_bytes <= 0:
                yield _concat_batches(buffered)
                buffered, remaining_bytes = [], target_bytes
    if buffered:
        yield _concat_batches(buffered)


def split_array_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Split a string or binary array into chunks using `rebatch_by_text_size`."""
    return (
        block["text"]
        for block in rebatch_by_text_size(
            pa.table({"text": texts}).to_batches(), target_bytes
        )
    )


def release_memory() -> None:
    """Release unused memory to the operating system.

    Workers are reused across tasks. Otherwise the Arrow and libc allocators would each retain their peak allocation,
    and the worker would hold the sum of both.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)
