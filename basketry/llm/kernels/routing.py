"""Multi-stage shuffle routing of n-gram key arrays to shards."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from basketry.llm.kernels.batches import find_run_starts


class ShuffleHop(NamedTuple):
    """One shuffle stage in range-partitioning keys into ``2**shard_bits`` equal-width shards.

    A sender partitions its keys by their leading ``bits`` bits only. With a million shards, partitioning in one stage
    would leave only a few keys per row. Instead, each slice goes to one shard in its range, which merges slices from
    many senders and partitions them further. This also distributes the aggregation of hot keys.
    """

    shard_bits: int
    bits: int

    def pieces(self, keys: np.ndarray, sender: int) -> Iterator[tuple[int, slice]]:
        """Partition sorted keys by prefix and return ``(target shard, slice)`` pairs."""
        shards_per_prefix = 1 << self.shard_bits - self.bits
        prefixes = keys >> 64 - self.bits
        starts = find_run_starts(prefixes).tolist()
        target_shards = (
            prefix * shards_per_prefix + sender % shards_per_prefix
            for prefix in prefixes[starts].tolist()
        )
        return zip(target_shards, map(slice, starts, [*starts[1:], len(keys)]))


def plan_shuffle_hops(shard_bits: int, bits_per_hop: int) -> list[ShuffleHop]:
    """Return the shuffle stages needed to route keys to their final shards."""
    return [
        ShuffleHop(shard_bits, bits)
        for bits in [*range(bits_per_hop, shard_bits, bits_per_hop), shard_bits]
    ]
