"""Synthetic test documents and reference implementations of tokenization and shingling."""

import random
import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from basketry.plans.sizing import create_local_df

Document = tuple[int | None, str | None]

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score predicted fingerprint component_id item label salt key mask count lane row place before block shard "
    "pseudonyms ids sequence_id offset sketch position digest n_tokens"
).split()

EDGE_CASE_DOCUMENTS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "one"),
    (9005, "  Two WORDS\n"),
    (9005, "  Two WORDS\n"),
    (9006, "ÉCOLE école İstanbul non-breaking wide \x1c\x00 漢字 🙂 é"),
    (9007, "same " * 500),
    (9008, " ".join(f"w{i * i % 5003}" for i in range(40_000))),
    (9009, "x" * 30_000),
    (-(2**63), "the smallest id"),
    (2**63 - 1, "the largest id"),
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic words with a long-tailed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ka ri mo ta len su vo ne pi dar".split()
    word_ids = (int(3000 ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def documents(
    spark: SparkSession, rows: Sequence[Document], clashing: bool = False
) -> DataFrame:
    """Create a documents DataFrame with three partitions, adding `CONFLICTING_COLUMNS` if ``clashing`` is set."""
    df = create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)
    return with_conflicting_columns(df) if clashing else df


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in `CONFLICTING_COLUMNS` that is not already present."""
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def reference_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def reference_shingles(text: str | None, length: int) -> list[str]:
    """Return all shingles of ``length`` words. A shorter text yields one shingle, or none if it has no words."""
    words = reference_words(text)
    return [
        " ".join(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    ]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows) -> list[tuple]:
    """Sort rows in a deterministic, null-safe order."""
    return sorted(rows, key=repr)
