"""FracMinHash text sketches, implemented with built-in Spark SQL functions.

A sketch retains every shingle hash in a fixed lowest fraction of the hash range, so its size scales with the text and
all sketches sample shingles consistently. This supports estimating the containment of a short text in a much longer
one, and merging sketches by set union.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    coalesce,
    concat,
    greatest,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    transform,
    try_divide,
)

from basketry.llm.text import let, shingle_hashes, text_or_empty

DEFAULT_SKETCH_FRACTION = 0.125
DEFAULT_SHINGLE_WORDS = 5


def sketch(
    text: Column,
    fraction: float = DEFAULT_SKETCH_FRACTION,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
) -> Column:
    """Return the text's distinct shingle hashes below the threshold, in ascending order.

    If no hash qualifies, the minimum hash is retained so that different short texts remain distinguishable. The
    sketch is empty only if the text is null or has no words.
    """
    return _downsample_hashes(
        shingle_hashes(coalesce(text, lit("")), shingle_words), fraction
    )


def with_sketch(
    docs: DataFrame,
    fraction: float = DEFAULT_SKETCH_FRACTION,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
) -> DataFrame:
    """Add a ``sketch`` column computed from the full, untruncated ``text`` column. Other columns pass through.

    Rows are processed independently: identical texts and duplicate rows get equal sketches, and empty input stays empty.
    """
    return docs.withColumn("sketch", sketch(text_or_empty(), fraction, shingle_words))


def merge_sketches(
    *sketches: Column, fraction: float = DEFAULT_SKETCH_FRACTION
) -> Column:
    """Return the union of the sketches, downsampling any built with a larger fraction to ``fraction``."""
    return _downsample_hashes(concat(*sketches), fraction)


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of the query's shingles found in the reference. Returns 1 for an empty query sketch."""
    return coalesce(
        try_divide(size(array_intersect(query, reference)), size(query)), lit(1.0)
    )


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets. Returns 1 if both sketches are empty."""
    total_size = size(left) + size(right)
    intersection_size = size(array_intersect(left, right))
    return coalesce(
        let(
            intersection_size, lambda overlap: try_divide(overlap, total_size - overlap)
        ),
        lit(1.0),
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return lower(
        array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def _downsample_hashes(hashes: Column, fraction: float) -> Column:
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must lie in (0, 1], got {fraction}")
    threshold = lit(max(int(fraction * 2**64), 1) - 2**63 - 1)

    def filter_by_threshold(values: Column) -> Column:
        return let(
            greatest(threshold, array_min(values)),
            lambda cutoff: F.filter(values, lambda h: h <= cutoff),
        )

    return sort_array(array_distinct(let(hashes, filter_by_threshold)))
