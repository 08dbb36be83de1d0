"""A keyed permutation of mixed-radix numbers, implemented as a column expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    lit,
    sequence,
    sha2,
    substring,
    transform,
    when,
)

from basketry.llm.text import let

_ROUNDS = 10


def permute(symbols: Column, radices: Column, key: Column) -> Column:
    """Apply a keyed, format-preserving bijection to an array with ``0 <= symbols[i] < radices[i]``.

    Uses a Feistel network whose halves are the even and odd positions. Each round adds a SHA-256 hash of the key and
    one half to each symbol of the other half, modulo its radix. Every output is therefore in range, and no rejection
    sampling is needed.
    """

    def apply_rounds(bounds: Column) -> Column:
        def apply_round(state: Column, round_number: Column) -> Column:
            def is_active(index: Column) -> Column:
                return index % 2 == round_number % 2

            def shift_active_half(seed: Column) -> Column:
                def shift_symbol(symbol: Column, index: Column) -> Column:
                    offset = conv(substring(_digest(seed, index), 1, 15), 16, 10).cast(
                        "bigint"
                    )
                    return when(
                        is_active(index),
                        ((symbol + offset) % bounds[index]).cast("int"),
                    ).otherwise(symbol)

                return transform(state, shift_symbol)

            inactive_half = F.filter(state, lambda _, index: ~is_active(index))
            return let(
                _digest(key, round_number, bounds, inactive_half), shift_active_half
            )

        return aggregate(
            sequence(lit(1), lit(_ROUNDS)), symbols.cast("array<int>"), apply_round
        )

    return let(radices, apply_rounds)


def _digest(*parts: Column) -> Column:
    return sha2(concat_ws("|", *(part.cast("string") for part in parts)), 256)
