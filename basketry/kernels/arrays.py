"""Conversions between Arrow lists of items and NumPy arrays of item codes."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def encode(values: pa.Array | pa.ChunkedArray, alphabet: pa.Array) -> np.ndarray:
    """Return the index of each value in ``alphabet``, or -1 if it is missing."""
    return pc.index_in(values, value_set=alphabet).fill_null(-1).to_numpy()


def dictionary_encode_sorted(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted distinct values and the index of each input value among them."""
    alphabet = pc.unique(values).sort()
    return alphabet, encode(values, alphabet)


def encode_lists(lists: pa.ChunkedArray, alphabet: pa.Array) -> list[np.ndarray]:
    """Apply `encode` to each list in a list column."""
    codes = encode(pc.list_flatten(lists), alphabet)
    ends = np.cumsum(pc.list_value_length(lists).to_numpy()).tolist()
    return [codes[start:end] for start, end in zip([0, *ends], ends)]


def filter_known_items(batch: pa.RecordBatch, known: pa.Array) -> pa.RecordBatch:
    """Filter each row's ``items`` list to the values in ``known``."""
    lists = batch["items"]
    values = pc.list_flatten(lists)
    is_known = pc.is_in(values, value_set=known.cast(values.type))
    ends = np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy())
    offsets = np.searchsorted(np.flatnonzero(is_known), np.append(0, ends)).astype(
        np.int32
    )
    filtered_items = pa.ListArray.from_arrays(
        offsets, values.filter(is_known), mask=lists.is_null()
    )
    return batch.set_column(
        batch.schema.get_field_index("items"), "items", filtered_items
    )


def list_column(
    rows: Sequence[Sequence[int]], alphabet: pa.Array | None = None
) -> pa.ListArray:
    """Build a list column from rows of integers, decoding them with ``alphabet`` if provided."""
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    values = pa.array(
        np.concatenate([np.asarray(row, np.int64) for row in ((), *rows)])
    )
    return pa.ListArray.from_arrays(
        offsets, values if alphabet is None else alphabet.take(values)
    )


def group_indices_by_code(codes: np.ndarray, num_codes: int) -> list[np.ndarray]:
    """Return the sorted indices at which each code in ``range(num_codes)`` occurs."""
    return np.split(
        np.argsort(codes, kind="stable"),
        np.cumsum(np.bincount(codes, minlength=num_codes)),
    )[:-1]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
