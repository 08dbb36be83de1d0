"""Compute MinHash LSH band keys for item sets and find the keys shared by multiple sets."""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketry.kernels.arrays import concat_ranges

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A key is its partition id followed by this many bits. Hash collisions only add candidate pairs to verify.
_PARTITION_LOCAL_BITS = 32


def compute_band_keys(
    batches: Iterator[pa.RecordBatch],
    num_bands: int,
    rows_per_band: int,
    num_partitions: int,
) -> Iterator[pa.RecordBatch]:
    """Replace each non-empty list of item ``hashes`` with ``buckets``: one key per band of its MinHash signature."""
    multipliers = (
        np.random.default_rng(0).integers(
            1 << 32, size=(num_bands, rows_per_band), dtype=np.uint32
        )
        | 1
    )
    for batch in batches:
        hashes = pc.list_flatten(batch["hashes"]).to_numpy().astype(np.uint32)
        lengths = pc.list_value_length(batch["hashes"]).to_numpy()
        starts = np.cumsum(lengths) - lengths
        keys = np.zeros((num_bands, len(batch)), np.uint64)
        for (band, _), multiplier in np.ndenumerate(multipliers):
            keys[band] = (
                keys[band] + np.minimum.reduceat(hashes * multiplier, starts)
            ) * _HASH_MULTIPLIER
        keys %= np.uint64(num_partitions << _PARTITION_LOCAL_BITS)
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * num_bands
        buckets = pa.ListArray.from_arrays(offsets, keys.T.ravel().view(np.int64))
        yield batch.drop_columns("hashes").append_column("buckets", buckets)


def pack_keys_by_partition(
    batches: Iterator[pa.RecordBatch], num_partitions: int
) -> Iterator[pa.RecordBatch]:
    """Pack integer ``id, buckets`` rows into one row per batch and partition (``part``).

    ``gaps`` holds the delta-encoded keys and ``ids`` the corresponding ids.

    Equal keys go to the same partition. If a key occurs more than three times in a batch, two entries stay there and
    the rest move together to a partition chosen by a per-batch salt. Both partitions still see a duplicate key, and
    a hot bucket overloads neither.
    """
    for batch in filter(len, batches):
        keys = pc.list_flatten(batch["buckets"]).to_numpy()
        order = np.argsort(keys)
        keys, row_indices = (
            keys[order],
            pc.list_parent_indices(batch["buckets"]).to_numpy()[order],
        )
        run_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        run_lengths = np.diff(run_starts, append=len(keys))
        overflow_indices = concat_ranges(
            run_starts[run_lengths > 3] + 2, run_lengths[run_lengths > 3] - 2
        )
        partition_ids = (keys >> _PARTITION_LOCAL_BITS) % num_partitions
        partition_ids[overflow_indices] = (
            partition_ids[overflow_indices] + zlib.crc32(keys)
        ) % num_partitions

        order = np.argsort(partition_ids, kind="stable")
        distinct_partitions, sizes = np.unique(partition_ids, return_counts=True)
        split_points = np.cumsum(sizes)[:-1]
        deltas = [
            _packed(np.diff(chunk, prepend=0))
            for chunk in np.split(keys[order], split_points)
        ]
        ids = [
            _packed(chunk)
            for chunk in np.split(
                batch["id"].to_numpy()[row_indices[order]], split_points
            )
        ]
        yield pa.record_batch(
            [distinct_partitions, deltas, ids], names=["part", "gaps", "ids"]
        )


def shared_keys(bundles: pa.Table) -> pa.Table:
    """Return ``bucket, id`` rows for the duplicate keys in one partition of `pack_keys_by_partition` output."""
    deltas, ids = (
        [_unpack_byte_planes(packed) for packed in bundles[name].to_pylist()]
        for name in ("gaps", "ids")
    )
    if not deltas:
        return pa.schema({"bucket": pa.int64(), "id": pa.int64()}).empty_table()
    entries = pa.table(
        {
            "bucket": np.concatenate([np.cumsum(chunk) for chunk in deltas]),
            "id": np.concatenate(ids),
        }
    )
    keys = np.sort(entries["bucket"].to_numpy())
    return entries.filter(
        pc.is_in(entries["bucket"], value_set=pa.array(keys[1:][keys[1:] == keys[:-1]]))
    )


def _packed(values: np.ndarray) -> bytes:
    """Serialize integers as byte planes, so equal bytes form runs that compress well in a shuffle."""
    return values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack_byte_planes(packed: bytes) -> np.ndarray:
    return np.frombuffer(
        np.frombuffer(packed, np.uint8).reshape(8, -1).T.tobytes(), "<i8"
    )
