"""Test FracMinHash (scaled MinHash) sketches against exact shingle sets."""

import re

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from basketry.llm.fingerprints import (
    sketch_to_hex,
    containment,
    merge_sketches,
    estimate_jaccard,
    sketch,
    with_sketch,
)
from basketry.plans.sizing import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    reference_shingles,
    generate_text,
    collect_sorted_rows,
)


def reference_sketch(*texts: str | None, fraction: float = 0.125) -> list[int]:
    unsigned_hashes = {
        xxhash.xxh64_intdigest(shingle.encode(), 42)
        for text in texts
        for shingle in reference_shingles(text, 5)
    }
    signed_hashes = sorted((value + 2**63) % 2**64 - 2**63 for value in unsigned_hashes)
    return [
        value for value in signed_hashes if value + 2**63 < fraction * 2**64
    ] or signed_hashes[:1]


def compute_similarities(spark, pairs: list[tuple]) -> list[tuple]:
    a, b = sketch(col("a")), sketch(col("b"))
    df = create_local_df(spark, pairs, "a string, b string")
    return list(
        map(
            tuple,
            df.select(
                containment(a, b), containment(b, a), estimate_jaccard(a, b)
            ).collect(),
        )
    )


@pytest.mark.parametrize("fraction", [0.125, 0.01, 1.0])
def test_sketch_contains_all_hashes_below_threshold(spark, fraction):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (None, "no id"),
        *((n, generate_text(n, 7 * n)) for n in range(30)),
    ]
    result_df = with_sketch(documents(spark, rows, clashing=True), fraction).select(
        "doc_id", "sketch", "key"
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (doc_id, reference_sketch(text, fraction=fraction), "mine")
        for doc_id, text in rows
    )


def test_merged_sketch_matches_sketch_of_shingle_union(spark):
    pairs = [
        (generate_text(n, n % 12), generate_text(100 + n, n * n % 40))
        for n in range(60)
    ]
    merged_sketch = merge_sketches(sketch(col("a")), sketch(col("b"), fraction=0.5))
    actual = (
        create_local_df(spark, pairs, "a string, b string")
        .select(merged_sketch)
        .collect()
    )
    assert [row[0] for row in actual] == [reference_sketch(*pair) for pair in pairs]


def test_containment_detects_passage_in_long_document(spark):
    passage = generate_text(1, 1500)
    unrelated_text = generate_text(2, 1500)
    long_text = f"{generate_text(3, 60_000)} {passage} {generate_text(4, 60_000)}"
    contained, half_contained, unrelated = compute_similarities(
        spark,
        [
            (passage, long_text),
            (f"{passage} {unrelated_text}", long_text),
            (unrelated_text, long_text),
        ],
    )
    assert contained[0] == 1 and contained[1] == contained[2] == pytest.approx(
        1500 / 121_500, rel=0.25
    )
    assert half_contained[0] == pytest.approx(0.5, abs=0.08)
    assert unrelated[0] < 0.02


def test_similarity_of_short_and_null_texts(spark):
    pairs = [("one", "ONE "), ("one", "two"), (None, " "), (None, "one")]
    assert compute_similarities(spark, pairs) == [
        (1, 1, 1),
        (0, 0, 0),
        (1, 1, 1),
        (1, 0, 0),
    ]


def test_sketch_to_hex(spark):
    assert (
        spark.range(1).select(sketch_to_hex(lit([-(2**63), 255]))).first()[0]
        == "8000000000000000" + "00000000000000ff"
    )


def test_plan_has_no_python_udf_or_shuffle(spark, small_warehouse, plan_of):
    plan = plan_of(
        with_sketch(spark.read.parquet(f"{small_warehouse}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_empty_table(spark):
    assert with_sketch(documents(spark, [])).collect() == []
