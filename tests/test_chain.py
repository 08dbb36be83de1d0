"""The file-to-file jobs and the command line, on the worked example. The broken lines are made up for the tests."""

import gzip
from dataclasses import replace

import pytest

from basketry.cli import main
from basketry.jobs import chain
from basketry.jobs.stages import JobOptions
from basketry.operators.parsing import BadInputError
from basketry.plans.sizing import create_local_df
from basketry.sources import text
from basketry.sources.tables import SCHEMAS
from tests.golden import (
    RECOMMENDATION_LINES,
    BASKET_LINES,
    ITEMSET_LINES,
    RULE_LINES,
    USER_LINES,
    read_text,
    write_text,
)
from tests.plain import collect_sorted_rows

OPTIONS = JobOptions(min_support=0.3)
RESUME_OPTIONS = replace(OPTIONS, resume=True)


@pytest.fixture
def folders(tmp_path):
    write_text(tmp_path / "in" / "D.dat", BASKET_LINES)
    write_text(tmp_path / "in" / "U.dat", USER_LINES)
    return [str(tmp_path / name) for name in ("in", "out", "work")]


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Provide a function that runs the CLI in the test SparkSession and returns its exit code and output."""
    monkeypatch.setattr("basketry.cli.build_session", lambda _: spark)

    def run_cli(*args):
        exit_code = main(list(map(str, args)))
        return exit_code, "".join(capsys.readouterr())

    return run_cli


def reused(reports):
    return [report.reused for report in reports]


def quarantined(spark, root, name):
    rows = collect_sorted_rows(spark.read.parquet(f"{root}/work/quarantine/{name}"))
    return [
        (position, file.partition(f"{root}/")[2], *rest)
        for position, file, *rest in rows
    ]


def test_cli_runs_pipeline_end_to_end(command, folders, tmp_path):
    exit_code, output = command("run", *folders, "--min-support", 0.3)
    assert exit_code == 0
    assert all(
        report in output
        for report in ("itemsets: 15 ", "rules: 10 ", "recommendations: 7 ")
    )
    assert read_text(tmp_path / "out" / "Freq") == ITEMSET_LINES
    assert read_text(tmp_path / "out" / "Rec") == RECOMMENDATION_LINES
    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == ["Freq", "Rec"]

    assert command(
        "export-rules", tmp_path / "work" / "rules", tmp_path / "rule-lines"
    ) == (0, "10 rules\n")
    assert sorted(read_text(tmp_path / "rule-lines")) == sorted(RULE_LINES)
    assert (
        command(
            "compare",
            write_text(tmp_path / "trusted", ITEMSET_LINES),
            tmp_path / "out" / "Freq",
        )[0]
        == 0
    )
    assert command("compare", tmp_path / "trusted", tmp_path / "out" / "Rec")[0] == 1

    exit_code, output = command("run", *folders)
    assert (exit_code, "already exists" in output) == (1, True)
    assert read_text(tmp_path / "out" / "Freq") == ITEMSET_LINES


def test_cli_runs_pipeline_stages_separately(command, folders, tmp_path):
    assert (
        command(
            "mine",
            *folders,
            "--min-support",
            0.3,
            "--min-confidence",
            1,
            "--num-partitions",
            3,
        )[0]
        == 0
    )
    assert (
        command(
            "rules", tmp_path / "work" / "itemsets", tmp_path / "work", "--overwrite"
        )[0]
        == 0
    )
    assert command("recommend", *folders, "--strict")[0] == 0
    assert read_text(tmp_path / "out" / "Rec") == RECOMMENDATION_LINES
    assert (
        command(
            "export-itemsets",
            tmp_path / "work" / "itemsets",
            tmp_path / "bare",
            "--style",
            "bare",
        )[0]
        == 0
    )
    assert read_text(tmp_path / "bare")[:2] == ["1", "1 10"]


def test_cli_inspection_commands(command, folders):
    baskets_path = f"{folders[0]}/D.dat"
    assert command("search", baskets_path, "--all-of", 1, 10, "--none-of", 2) == (
        0,
        "3\n",
    )
    assert "|10|0|5|2|4|2.7|" in command("profile", baskets_path)[1].replace(" ", "")
    assert "|1|NULL|4|10|" in command("histogram", baskets_path, "--bounds", 2)[
        1
    ].replace(" ", "")


@pytest.mark.parametrize(
    "extra",
    [
        ["--min-support", 2],
        ["--min-confidence", -1],
        ["--num-partitions", 0],
        ["--what"],
    ],
)
def test_cli_fails_fast_on_invalid_arguments(command, folders, tmp_path, extra):
    with pytest.raises(SystemExit, match="2"):
        command("run", *folders, *extra)
    assert not (tmp_path / "work").exists()


def test_missing_user_file_raises_before_mining(spark, tmp_path):
    write_text(tmp_path / "D.dat", BASKET_LINES)
    with pytest.raises(FileNotFoundError, match="U.dat"):
        chain.run_mine_and_recommend_job(
            spark, str(tmp_path), f"{tmp_path}/out", f"{tmp_path}/work"
        )
    assert not (tmp_path / "out").exists()


def test_invalid_lines_raise_in_strict_mode_and_are_otherwise_quarantined(
    spark, folders, tmp_path
):
    write_text(tmp_path / "in" / "D.dat", [*BASKET_LINES, "1 1", ""])
    write_text(tmp_path / "in" / "U.dat", ["2 x", *USER_LINES])
    with pytest.raises(BadInputError, match="basket line"):
        chain.run_mine_and_recommend_job(spark, *folders, replace(OPTIONS, strict=True))

    reports = chain.run_mine_and_recommend_job(spark, *folders, OPTIONS)
    assert [(report.records, report.quarantined) for report in reports] == [
        (15, 2),
        (10, 0),
        (8, 1),
    ]
    assert read_text(tmp_path / "out" / "Rec") == ["0", *RECOMMENDATION_LINES]
    assert quarantined(spark, tmp_path, "users") == [
        (0, "in/U.dat", 1, "2 x", "bad_token", 1)
    ]
    assert quarantined(spark, tmp_path, "baskets") == [
        (10, "in/D.dat", 11, "1 1", "repeated_item", 1),
        (11, "in/D.dat", 12, "", "blank", None),
    ]
    with pytest.raises(BadInputError, match="user line"):
        chain.run_recommendation_job(
            spark, *folders, replace(OPTIONS, strict=True, overwrite=True)
        )


def test_valid_stores_are_not_scanned_for_invalid_rows(
    spark, folders, tmp_path, monkeypatch
):
    scanned_files = {}
    original_quarantine = chain._set_aside

    def quarantine_spy(invalid_df, record_type, *args):
        scanned_files[record_type] = invalid_df.inputFiles()
        return original_quarantine(invalid_df, record_type, *args)

    monkeypatch.setattr(chain, "_set_aside", quarantine_spy)
    chain.run_mine_and_recommend_job(spark, *folders, OPTIONS)
    assert (scanned_files["itemset"], scanned_files["rule"]) == ([], [])
    assert (
        quarantined(spark, tmp_path, "itemsets")
        == quarantined(spark, tmp_path, "rules")
        == []
    )


@pytest.mark.parametrize(("copies", "faults"), [(0, 0), (0, 2), (1, 1), (2, 0)])
def test_invalid_stored_rows_are_quarantined_but_duplicates_are_not(
    spark, folders, tmp_path, copies, faults
):
    stores = {
        "stored_itemsets": [([1], 5)] * copies
        + [([1, None], 5), (None, None)][:faults],
        "stored_rules": [(None, [1], 2, 0.9)] * copies
        + [(1, [1], None, 0.9), (1, None, 2, None)][:faults],
    }
    for name, rows in stores.items():
        create_local_df(spark, rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}")
    reports = chain.rules_job(spark, f"{tmp_path}/stored_itemsets", folders[2])
    reports += chain.run_recommendation_job(
        spark, *folders, rule_store=f"{tmp_path}/stored_rules"
    )
    assert [report.quarantined for report in reports] == [faults, faults]
    if faults:
        with pytest.raises(BadInputError, match="rule"):
            chain.run_recommendation_job(
                spark,
                *folders,
                replace(RESUME_OPTIONS, strict=True),
                f"{tmp_path}/stored_rules",
            )


def test_invalid_lines_are_located_without_materializing_valid_lines(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 1_000)
    write_text(
        tmp_path / "D.dat" / "a", ["x", *["1 2"] * 400, "x", "x", *["3"] * 400, ""]
    )
    write_text(tmp_path / "D.dat" / "b", ["1", "x", "2"])
    invalid_df = text.read_invalid_lines(spark, f"{tmp_path}/D.dat")
    assert collect_sorted_rows(invalid_df, "position", "line_number") == [
        (0, 1),
        (401, 402),
        (402, 403),
        (803, 804),
        (805, 2),
    ]
    assert spark.read.parquet(*invalid_df.inputFiles()).count() < 20


def test_resume_reruns_only_incomplete_or_stale_stages(
    spark, folders, tmp_path, monkeypatch
):
    def fail_after_partial_write(_, path, *__):
        write_text(tmp_path / path / "part-00000", RECOMMENDATION_LINES[:3])
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(chain, "export_recommendations", fail_after_partial_write)
        chain.run_mine_and_recommend_job(spark, *folders, OPTIONS)

    assert reused(
        chain.run_mine_and_recommend_job(spark, *folders, RESUME_OPTIONS)
    ) == [True, True, False]
    assert read_text(tmp_path / "out" / "Rec") == RECOMMENDATION_LINES
    assert [
        read_text(backup) for backup in (tmp_path / "out").glob("_replaced-Rec-*")
    ] == [RECOMMENDATION_LINES[:3]]
    assert reused(
        chain.run_mine_and_recommend_job(spark, *folders, RESUME_OPTIONS)
    ) == [True, True, True]

    high_confidence_options = replace(RESUME_OPTIONS, min_confidence=0.9)
    assert reused(
        chain.run_mine_and_recommend_job(spark, *folders, high_confidence_options)
    ) == [True, False, False]
    next((tmp_path / "out" / "Rec").glob("part-*")).write_text("")
    assert reused(
        chain.run_mine_and_recommend_job(spark, *folders, high_confidence_options)
    ) == [True, True, False]
    write_text(tmp_path / "in" / "D.dat", BASKET_LINES[1:])
    assert reused(
        chain.run_mine_and_recommend_job(spark, *folders, high_confidence_options)
    ) == [False, False, False]


def test_resume_detects_changes_in_partition_directory(spark, tmp_path):
    folders = [str(tmp_path / name) for name in ("in", "out", "work")]
    write_text(tmp_path / "in" / "D.dat" / "day=1" / "part-0", ["5 6"])
    chain.run_mining_job(spark, *folders, OPTIONS)
    write_text(tmp_path / "in" / "D.dat" / "day=1" / "part-0", BASKET_LINES)
    assert reused(chain.run_mining_job(spark, *folders, RESUME_OPTIONS)) == [
        False,
        False,
    ]
    assert read_text(tmp_path / "out" / "Freq") == ITEMSET_LINES


def test_reads_glob_inputs_and_repartitions_single_gzip_file_for_matching(
    spark, command, tmp_path, monkeypatch
):
    write_text(tmp_path / "in" / "2024-12" / "D.dat", ["7 8"] * 50)
    write_text(tmp_path / "in" / "2025-01" / "D.dat", BASKET_LINES[:4])
    write_text(tmp_path / "in" / "2025-02" / "D.dat", ["x", *BASKET_LINES[4:]])
    (tmp_path / "in" / "2025-02" / "U.dat").mkdir()
    (tmp_path / "in" / "2025-02" / "U.dat" / "all.gz").write_bytes(
        gzip.compress("\n".join(USER_LINES).encode())
    )
    partition_counts = []
    original_parse = chain.parse_users
    monkeypatch.setattr(
        chain,
        "parse_users",
        lambda df: partition_counts.append(df.rdd.getNumPartitions())
        or original_parse(df),
    )

    folders = tmp_path / "in" / "2025-*", tmp_path / "out", tmp_path / "work"
    assert (
        command(
            "run",
            *folders,
            "--min-support",
            0.3,
            "--num-partitions",
            2,
            "--match-partitions",
            5,
        )[0]
        == 0
    )
    assert (
        read_text(tmp_path / "out" / "Freq"),
        read_text(tmp_path / "out" / "Rec"),
    ) == (ITEMSET_LINES, RECOMMENDATION_LINES)
    assert partition_counts == [5]
    assert quarantined(spark, tmp_path, "baskets") == [
        (4, "in/2025-02/D.dat", 1, "x", "bad_token", 0)
    ]
    assert (
        "does not exist"
        in command("run", tmp_path / "in" / "2026-*", *folders[1:], "--overwrite")[1]
    )
