"""Test that pseudonyms are format-preserving, valid and consistent, and that non-PII data is unchanged.

All addresses, numbers and secrets in this module are synthetic test data.
"""

import re
from datetime import date, datetime, timedelta
from itertools import product

from pyspark.sql.functions import col, lit

from basketry.llm.feistel import permute
from basketry.llm.pseudonyms import pseudonymize
from basketry.plans.sizing import create_local_df
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)

PII_EXAMPLES = {
    "email": [
        "Ann.Lee-7@mail.example.org",
        "x@y.de",
        "éloïse+news@exämple.fr",
        "иван@пример.рф",
    ],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "card": ["4111111111111111", "5500 0000 0000 0004", "3782-822463-10005"],
    "social_security_number": ["123-45-6789", "667-01-0001"],
    "ip_address": ["192.168.0.17", "8.8.8.8", "255.255.10.0"],
    "date": ["1984-02-29", "2001/09/30", "12/31/1999", "31/12/1999", "07.03.2021"],
    "phone": [
        "+1 (136) 555-7479",
        "202-555-0143",
        "(202) 555.0143",
        "+49 30 901820",
        "+442079460958",
    ],
}
NON_PII_EXAMPLES = [
    "4111111111111112",
    "DE88370400440532013000",
    "666-12-3456 000-12-3456 123-00-4567",
    "256.1.1.1 1.2.3.4.5",
    "2023-02-30 1850-01-01 13/13/2020",
    "version 3. CC BY-NC 4.0. costs 1,299.00 in 2024, @handle, a@b",
    'token = "ab4111111111111111cd"',
    "9" * 5000 + " " + "a." * 5000 + "@",
]


def pseudonymize_texts(spark, texts: list[str], secret: str = "s3cret") -> list:
    rows = pseudonymize(documents(spark, list(enumerate(texts))), secret).collect()
    return sorted(rows, key=lambda row: row.doc_id)


def shape(value: str) -> str:
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in value
    )


def test_feistel_network_is_keyed_permutation(spark):
    domain = [list(symbols) for symbols in product(range(3), range(10), range(7))]
    df = create_local_df(
        spark, [(symbols,) for symbols in domain], "symbols array<int>"
    )
    permuted = df.select(
        *(permute(col("symbols"), lit([3, 10, 7]), lit(key)) for key in "ab")
    ).collect()
    assert (
        sorted(first for first, _ in permuted)
        == sorted(second for _, second in permuted)
        == domain
    )
    assert sum(first == second for first, second in permuted) < 10


def test_pseudonyms_are_valid_and_preserve_format(spark):
    cases = [
        (pii_type, value)
        for pii_type, values in PII_EXAMPLES.items()
        for value in values
    ]
    first_pass_rows = pseudonymize_texts(
        spark, [f"Write ({value}), or: {value}." for _, value in cases]
    )
    for (pii_type, value), row, second_pass_row in zip(
        cases,
        first_pass_rows,
        pseudonymize_texts(spark, [row.text for row in first_pass_rows]),
    ):
        pseudonym = row.pseudonyms[0].value
        assert [tuple(entry) for entry in row.pseudonyms] == [(pii_type, pseudonym)] * 2
        assert row.text == f"Write ({pseudonym}), or: {pseudonym}."
        assert pseudonym != value and shape(pseudonym) == shape(value)
        assert [entry.kind for entry in second_pass_row.pseudonyms] == [pii_type] * 2


def test_check_digits_are_valid(spark):
    card, iban = (
        row.text
        for row in pseudonymize_texts(
            spark, [PII_EXAMPLES["card"][0], PII_EXAMPLES["iban"][0]]
        )
    )
    assert (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(card))
        )
        % 10
        == 0
    )
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert (card[0], iban[:2]) == ("4", "DE")


def test_pseudonyms_are_consistent_across_formats(spark):
    equivalent_pairs = [
        ("4111111111111111", "4111-1111-1111-1111"),
        ("+1 (202) 555-0143", "202.555.0143"),
        ("ann@example.org", "ANN@Example.ORG"),
    ]
    texts = [
        row.text
        for row in pseudonymize_texts(
            spark, [text for pair in equivalent_pairs for text in pair]
        )
    ]
    normalized = [re.sub(r"\W", "", text).lower()[-10:] for text in texts]
    assert normalized[::2] == normalized[1::2]

    rows = pseudonymize_texts(
        spark, ["1990-03-05", "5.3.1990", "March 5, 1990", "5 March 1990"]
    )
    date_formats = ["%Y-%m-%d", "%d.%m.%Y", "%B %d, %Y", "%d %B %Y"]
    assert (
        len(
            {
                datetime.strptime(row.text, date_format)
                for row, date_format in zip(rows, date_formats)
            }
        )
        == 1
    )


def test_distinct_values_get_distinct_pseudonyms(spark):
    values = [str(date(1999, 1, 1) + timedelta(days)) for days in range(800)] + [
        f"10.0.0.{n}" for n in range(256)
    ]
    assert len(
        set(pseudonymize_texts(spark, [" ".join(values)])[0].text.split())
    ) == len(values)


def test_different_secrets_produce_different_pseudonyms(spark):
    assert (
        pseudonymize_texts(spark, PII_EXAMPLES["card"], "one")[0].text
        != pseudonymize_texts(spark, PII_EXAMPLES["card"], "two")[0].text
    )


def test_preserves_non_pii_text_and_other_columns(spark):
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(NON_PII_EXAMPLES), (None, "no id")]
    result_df = pseudonymize(documents(spark, rows, clashing=True), "s3cret")
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert collect_sorted_rows(
        result_df.select("doc_id", "text", "pseudonyms", "key")
    ) == sort_rows((*row, [], "mine") for row in rows)


def test_replaces_pii_at_both_ends_of_long_text(spark):
    filler = generate_text(3, 60_000)
    [row] = pseudonymize_texts(
        spark, [f"4111111111111111 4111111111111112 {filler} 192.168.0.17"]
    )
    card, ip_address = (entry.value for entry in row.pseudonyms)
    assert row.text == f"{card} 4111111111111112 {filler} {ip_address}"


def test_replaces_only_selected_pii_types(spark):
    [row] = pseudonymize(
        documents(spark, [(1, "1984-02-29 192.168.0.17")]), "s3cret", ["ip_address"]
    ).collect()
    assert row.text.startswith("1984-02-29 ") and [
        entry.kind for entry in row.pseudonyms
    ] == ["ip_address"]


def test_plan_has_no_python_udf_shuffle_or_secret(spark, small_warehouse, plan_of):
    plan = plan_of(
        pseudonymize(
            spark.read.parquet(f"{small_warehouse}/documents.parquet"), "s3cret"
        )
    )
    assert not re.search("Python|Arrow|Pandas|Exchange|s3cret", plan)


def test_empty_table(spark):
    assert pseudonymize_texts(spark, []) == []
