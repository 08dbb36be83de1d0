"""Reading item lines. The broken lines are made up for the tests."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketry.operators.parsing import (
    BadInputError,
    parse_baskets,
    parse_lines,
    parse_users,
    validate_baskets,
)
from basketry.plans.sizing import create_local_df
from tests.plain import collect_sorted_rows
from tests.warehouses import EDGE_CASE_LINES


def make_lines_df(spark, lines):
    return create_local_df(
        spark, list(enumerate(lines)), "basket_id bigint, line string"
    ).repartition(2)


def plain_parse(line):
    tokens = (line or "").strip("".join(map(chr, range(33)))).split(" ")
    is_valid = all(
        re.fullmatch("[+-]?[0-9]+", token) and -(2**31) <= int(token) < 2**31
        for token in tokens
    )
    return tuple(map(int, tokens)) if is_valid else None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_edge_case_lines_match_reference_parser_with_and_without_ansi(
    spark, configure, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    parsed_df = parse_lines(make_lines_df(spark, EDGE_CASE_LINES))
    assert collect_sorted_rows(parsed_df, "basket_id", "items") == list(
        enumerate(map(plain_parse, EDGE_CASE_LINES))
    )


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(st.text("0129  +-\t.", max_size=12), min_size=20, max_size=60))
def test_generated_lines_match_reference_parser(spark, lines):
    parsed_df = parse_lines(make_lines_df(spark, lines))
    assert collect_sorted_rows(parsed_df, "basket_id", "items") == list(
        enumerate(map(plain_parse, lines))
    )


def test_very_long_lines_are_not_truncated(spark):
    long_line = " ".join(map(str, range(80_000)))
    lines_df = make_lines_df(spark, [long_line, f"{long_line} x", f"{long_line} 5"])
    assert [len(row["items"]) for row in parse_baskets(lines_df).collect()] == [80_000]
    errors = collect_sorted_rows(validate_baskets(lines_df), "reason", "token_index")
    assert errors == [("bad_token", 80_000), ("repeated_item", 80_000)]


def test_validation_reports_first_applicable_reason(spark):
    expected = {
        None: ("blank", None),
        " \t": ("blank", None),
        "1  2": ("bad_token", 1),
        "1 1 2147483648 x": ("bad_token", 3),
        "1 1 2147483648": ("overflow", 2),
        "3 7 4 +7 3": ("repeated_item", 3),
    }
    errors_df = validate_baskets(make_lines_df(spark, [*expected, "\t+7 008 -3 "]))
    assert collect_sorted_rows(errors_df, "basket_id", "reason", "token_index") == [
        (i, *error) for i, error in enumerate(expected.values())
    ]


def test_strict_mode_error_identifies_invalid_basket(spark):
    with pytest.raises(BadInputError, match="basket_id=1.*repeated_item"):
        validate_baskets(make_lines_df(spark, ["1 2", "1 1"]), strict=True)
    assert validate_baskets(make_lines_df(spark, ["1 2"]), strict=True).isEmpty()


def test_parse_users_deduplicates_items_and_returns_no_items_for_malformed_lines(spark):
    users_df = parse_users(make_lines_df(spark, ["10 9 9", "1,2", None]))
    assert collect_sorted_rows(users_df, "basket_id", "items", "well_formed") == [
        (0, (9, 10), True),
        (1, (), False),
        (2, (), False),
    ]
