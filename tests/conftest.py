"""Shared pytest fixtures for the Spark session and test warehouses."""

import logging
import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from basketry.operators.containment import PatternIndex
from basketry.plans.sizing import BROADCAST_LIMIT_SETTING
from basketry.session import build_session
from tests.warehouses import write_awkward_warehouse, write_warehouse

pytest.register_assert_rewrite("tests.agreement")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, which the optimizing JIT compiler only slows down.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone, so use one far from UTC with a DST transition in the data's range.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("basketry-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides session settings for one test."""
    original_settings = {}

    def set_conf(name: str, value: object) -> None:
        original_settings.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def no_broadcasts(configure: Callable[[str, object], None]) -> None:
    """Disable broadcast joins to exercise the query plans for large inputs."""
    configure(BROADCAST_LIMIT_SETTING, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(params=["small-data plan", "big-data plan"])
def either_plan(request: pytest.FixtureRequest) -> None:
    """Run a test once with broadcast joins and once without."""
    if request.param == "big-data plan":
        request.getfixturevalue("no_broadcasts")


@pytest.fixture
def no_gathered_baskets(monkeypatch: pytest.MonkeyPatch) -> None:
    """Fail the test if pair counting aggregates baskets in memory, which should only happen with a large dictionary."""
    monkeypatch.setattr(
        "basketry.operators.pairs.map_kept_items",
        lambda *_: pytest.fail("Baskets were gathered"),
    )


@pytest.fixture
def large_store(
    spark: SparkSession, configure: Callable[[str, object], None]
) -> DataFrame:
    """Return a rule set too large to broadcast, in which each item from 1 to 2,000 implies its negative."""
    configure(BROADCAST_LIMIT_SETTING, 60_000)
    columns = (
        "id AS rule_id",
        "array(id) AS antecedent",
        "-id AS consequent",
        "0.9D AS confidence",
    )
    return spark.range(1, 2_001).selectExpr(*columns)


@pytest.fixture
def shuffled_entries(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Record the number of item entries shuffled by each containment join."""
    counts = []
    original_join = PatternIndex._meet_by_shuffle

    def join_spy(index: PatternIndex, entries: DataFrame, *args: object) -> DataFrame:
        counts.append(entries.count())
        return original_join(index, entries, *args)

    monkeypatch.setattr(PatternIndex, "_meet_by_shuffle", join_spy)
    return counts


@pytest.fixture
def joined_lists(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Record the length of the ``items`` array in each match produced by a containment join on rules."""
    lengths, original_join = [], PatternIndex.join

    def join_spy(index: PatternIndex, *args: object, **kwargs: object) -> DataFrame:
        matches = original_join(index, *args, **kwargs)
        lengths.extend(
            len(row["items"]) for row in matches.dropna(subset="consequent").collect()
        )
        return matches

    monkeypatch.setattr(PatternIndex, "join", join_spy)
    return lengths


@pytest.fixture
def plan_of(capsys: pytest.CaptureFixture) -> Callable[[DataFrame], str]:
    """Return a function that captures a DataFrame's physical plan as text."""

    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def reported(caplog: pytest.LogCaptureFixture) -> Callable[[], list]:
    """Return a function that lists the values logged by the reports so far."""
    caplog.set_level(logging.INFO, "basketry.queries")
    return lambda: [
        record.args
        for record in caplog.records
        if record.name.startswith("basketry.queries")
    ]


@pytest.fixture(scope="session")
def sample_warehouses() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_warehouse(sample_warehouses: str) -> str:
    return os.path.join(sample_warehouses, "sf0.001")


@pytest.fixture(scope="session")
def medium_warehouse(sample_warehouses: str) -> str:
    return os.path.join(sample_warehouses, "sf0.01")


@pytest.fixture(scope="session")
def awkward_warehouse(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_awkward_warehouse(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_warehouse(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_warehouse(tmp_path_factory.mktemp("empty"))
