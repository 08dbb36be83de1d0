"""Column expressions that tokenize text into words and shingles."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    when,
    xxhash64,
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it per reference."""
    return transform(array(value), lambda x: func(x))[0]


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit("")).alias(column)


def words(text: Column) -> Column:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return regexp_extract_all(
        translate(text, ascii_uppercase, ascii_lowercase), lit(_WORD_PATTERN), 0
    )


def shingle_hashes(text: Column, length: int) -> Column:
    """Return the XXH64 hash (seed 42) of each space-joined shingle of ``length`` words, including duplicates.

    Text with fewer than ``length`` words produces one shingle, and text with no words produces none.
    """
    if length < 1:
        raise ValueError(f"A shingle needs at least one word, got {length}")

    def hash_shingles(tokens: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            return xxhash64(
                concat_ws(
                    " ", *(get(tokens, start + offset) for offset in range(length))
                )
            )

        starts = sequence(lit(0), greatest(size(tokens) - length, lit(0)))
        return when(size(tokens) > 0, transform(starts, hash_shingle_at)).otherwise(
            array()
        )

    return let(words(text), hash_shingles)
