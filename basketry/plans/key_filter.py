"""Bloom filtering to drop rows with no matching join key before the shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from basketry.plans.lineage import (
    materialize_table,
    run_with_metrics,
    with_column_no_pushdown,
)
from basketry.plans.sizing import fits_broadcast, total_bytes

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 3
_MAX_WORDS = 1 << 20


class KeyBloomFilter:
    """A Bloom filter stored as a table of 64-bit words, which stays small when the keys are too large to broadcast.

    The input DataFrame is read twice, so it should be materialized.
    """

    def __init__(self, df: DataFrame, column: str):
        self._type = df.schema[column].dataType
        n_keys = df.agg(approx_count_distinct(xxhash64(column))).first()[0]
        self._n_words = min(1 + n_keys // _KEYS_PER_WORD, _MAX_WORDS)
        word_index, mask = self._place(xxhash64(column))
        words = df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
        self._words, metrics = run_with_metrics(
            words, materialize_table, size=total_bytes(words)
        )
        self._size = metrics["size"]

    def narrow(self, df: DataFrame, column: str) -> DataFrame:
        """Return matching rows plus a few false positives, or all rows if the filter is too large to broadcast."""
        return (
            self._probe(df, column, "left_semi")
            if fits_broadcast(df.sparkSession, self._size)
            else df
        )

    def rest(self, df: DataFrame, column: str) -> DataFrame:
        """Return exactly the rows that `narrow` drops."""
        if not fits_broadcast(df.sparkSession, self._size):
            return df.limit(0)
        return self._probe(df, column, "left_anti")

    def _probe(self, df: DataFrame, column: str, how: str) -> DataFrame:
        key = (
            col(column)
            if df.schema[column].dataType == self._type
            else col(column).try_cast(self._type)
        )
        hashed_df = with_column_no_pushdown(df, "_hash", xxhash64(key))
        word_index, mask = self._place(col("_hash"))
        might_contain = (word_index == col("_word")) & (
            mask.bitwiseAND(bitwise_not("_bits")) == 0
        )
        return hashed_df.join(broadcast(self._words), might_contain, how).drop("_hash")

    def _place(self, key_hash: Column) -> tuple[Column, Column]:
        """Return a key's word index and bitmask. Six hash bits select each mask bit, and the rest select the word."""
        one = lit(1).cast("bigint")
        mask = lit(0).cast("bigint")
        for _ in range(_BITS_PER_KEY):
            mask = mask.bitwiseOR(
                call_function("shiftleft", one, key_hash.bitwiseAND(63).cast("int"))
            )
            key_hash = shiftright(key_hash, 6)
        return pmod(key_hash, lit(self._n_words)), mask
