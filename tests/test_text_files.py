"""Reading and writing text files. The broken lines are made up for the tests."""

import gzip

import pytest

from basketry.jobs.comparison import compare_folders
from basketry.jobs.ingest import build_basket_file, import_baskets
from basketry.operators.parsing import BadInputError
from basketry.plans.sizing import create_local_df
from basketry.sources.basket_files import read_baskets, read_users
from basketry.sources.stores import load_itemsets, load_rules, save_itemsets, save_rules
from basketry.sources.tables import read_table
from basketry.sources.text import (
    export_itemsets,
    read_itemset_export,
    read_numbered_lines,
)
from tests.golden import read_text, write_text
from tests.plain import collect_sorted_rows


@pytest.mark.usefixtures("either_plan")
def test_line_numbers_follow_file_name_order_regardless_of_splits(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 700)
    configure("spark.sql.files.openCostInBytes", 1)
    lines = [str(number) if number % 50 else "" for number in range(3_000)]
    for name, start, end in (
        ("a b", 0, 7),
        ("a!", 7, 2_000),
        ("b", 2_000, 2_000),
        ("c", 2_000, 2_900),
    ):
        write_text(tmp_path / name, lines[start:end])
    (tmp_path / "d.gz").write_bytes(gzip.compress("\r\n".join(lines[2_900:]).encode()))
    assert collect_sorted_rows(read_numbered_lines(spark, str(tmp_path))) == list(
        enumerate(lines)
    )


def test_every_line_is_imported_or_quarantined(spark, tmp_path):
    path = write_text(
        tmp_path / "D.dat", ["\t+7 007 -3 ", "", "1.0", "2147483648", "2 1"]
    )
    imported_df = import_baskets(
        spark, path, f"{tmp_path}/table", f"{tmp_path}/quarantine"
    )
    assert collect_sorted_rows(imported_df) == [((2, 1),), ((7, 7, -3),)]
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert collect_sorted_rows(quarantined_df, "line", "reason") == [
        ("", "blank"),
        ("1.0", "bad_token"),
        ("2147483648", "overflow"),
    ]


def test_tokens_can_be_read_as_strings(spark, tmp_path):
    path = write_text(tmp_path / "D.dat", [" 007 tea "])
    assert collect_sorted_rows(read_baskets(spark, path, as_strings=True)) == [
        (("007", "tea"),)
    ]


def test_string_tokens_are_validated(spark, tmp_path):
    path = write_text(tmp_path / "D.dat", ["", "tea milk", "tea  milk"])
    baskets_df = read_baskets(
        spark, path, as_strings=True, quarantine=f"{tmp_path}/bad"
    )
    assert collect_sorted_rows(baskets_df) == [(("tea", "milk"),)]
    errors = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/bad"), "line_number", "reason", "token_index"
    )
    assert errors == [(1, "blank", None), (3, "bad_token", 1)]
    with pytest.raises(BadInputError, match="basket line"):
        read_baskets(spark, path, as_strings=True, strict=True)


def test_malformed_user_lines_keep_their_row_index(spark, tmp_path):
    users_df = read_users(
        spark, write_text(tmp_path / "U.dat", ["10 9 9", "x", "9 10"])
    )
    assert collect_sorted_rows(users_df) == [
        (0, (9, 10), True),
        (1, (), False),
        (2, (9, 10), True),
    ]


@pytest.mark.parametrize("read", [read_baskets, read_users])
def test_strict_mode_raises_on_malformed_line(spark, tmp_path, read):
    with pytest.raises(BadInputError, match="1  2"):
        read(spark, write_text(tmp_path / "lines", ["1 1", "1  2"]), strict=True)


def test_basket_file_built_from_scans_round_trips(spark, awkward_warehouse, tmp_path):
    scans_df = read_table(spark, awkward_warehouse, "purchase_log")
    receipts_df = build_basket_file(
        scans_df, f"{tmp_path}/D.dat", f"{tmp_path}/quarantine"
    )
    assert collect_sorted_rows(
        read_baskets(spark, f"{tmp_path}/D.dat", strict=True)
    ) == collect_sorted_rows(receipts_df, "items")
    reasons_df = (
        spark.read.parquet(f"{tmp_path}/quarantine").select("reason").distinct()
    )
    assert collect_sorted_rows(reasons_df) == [("no_item",), ("no_quantity",)]


def test_itemset_export_styles(spark, tmp_path):
    itemsets_df = create_local_df(
        spark,
        [([2, 9, 10], 4), ([1], 8), ([10], 7)],
        "items array<bigint>, freq bigint",
    )
    for style in ("counted", "bare", "braces"):
        assert export_itemsets(itemsets_df, f"{tmp_path}/{style}", style) == 3
    assert read_text(tmp_path / "counted") == ["10: 7", "1: 8", "2 9 10: 4"]
    assert read_text(tmp_path / "bare") == ["1", "10", "2 9 10"]
    assert sorted(read_text(tmp_path / "braces")) == [
        "{10}: 7",
        "{1}: 8",
        "{2,9,10}: 4",
    ]
    assert collect_sorted_rows(
        read_itemset_export(spark, f"{tmp_path}/counted")
    ) == collect_sorted_rows(itemsets_df)
    with pytest.raises(ValueError, match="style"):
        export_itemsets(itemsets_df, f"{tmp_path}/other", "other")


def test_stores_preserve_string_items(spark, tmp_path):
    itemsets_df = create_local_df(
        spark, [(["a", "b"], 2**40)], "items array<string>, freq bigint"
    )
    rules_df = create_local_df(
        spark,
        [(["a"], "b", 6 / 7)],
        "antecedent array<string>, consequent string, confidence double",
    )
    save_itemsets(itemsets_df, f"{tmp_path}/itemsets")
    save_rules(rules_df, f"{tmp_path}/rules")
    assert collect_sorted_rows(
        load_itemsets(spark, f"{tmp_path}/itemsets", "string")
    ) == collect_sorted_rows(itemsets_df)
    assert collect_sorted_rows(load_rules(spark, f"{tmp_path}/rules", "string")) == [
        (None, ("a",), "b", 6 / 7)
    ]


@pytest.mark.parametrize(
    ("lines", "expected"),
    [
        (["a", "b", "c", "c"], ("equal", 4, 4, None, 0, 0)),
        (["a", "b", "c"], ("count_differs", 4, 3, None, 1, 0)),
        (["a", "b", "C", "c"], ("line_differs", 4, 4, 2, 1, 1)),
        (["b", "a", "c", "c"], ("line_differs", 4, 4, 0, 0, 0)),
        ([], ("count_differs", 4, 0, None, 4, 0)),
    ],
)
def test_compare_folders(spark, tmp_path, lines, expected):
    write_text(tmp_path / "trusted" / "part-0", ["a"])
    write_text(tmp_path / "trusted" / "part-1", ["b", "c", "c"])
    write_text(tmp_path / "other" / "part-0", lines)
    assert collect_sorted_rows(
        compare_folders(spark, f"{tmp_path}/trusted", f"{tmp_path}/other").drop(
            "run_name"
        )
    ) == [expected]
