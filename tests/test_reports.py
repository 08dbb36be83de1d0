"""Check that every report with a SQL equivalent returns exactly the same results as DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from operator import itemgetter

import pytest

from tests.agreement import assert_matches_sql

WAREHOUSES = ["small_warehouse", "awkward_warehouse", "empty_warehouse"]


def get_reports_with_sql():
    for module_name in (
        "baskets",
        "itemsets",
        "rules",
        "recommendations",
        "stores",
        "items",
    ):
        report_module, sql_module = (
            import_module(f"basketry.queries.{module_name}{suffix}")
            for suffix in ("", "_sql")
        )
        for name, report in vars(report_module).items():
            if getattr(
                report, "__module__", None
            ) == report_module.__name__ and hasattr(sql_module, name.upper()):
                yield pytest.param(report, getattr(sql_module, name.upper()), id=name)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since running them serially would leave most cores idle."""

    def compare(warehouse_dir, report, sql):
        assert_matches_sql(report(spark, warehouse_dir), warehouse_dir, sql)

    selected_params = (
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    )
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (warehouse, report, sql): pool.submit(
            compare, request.getfixturevalue(warehouse), report, sql
        )
        for warehouse, report, sql in map(
            itemgetter("warehouse", "report", "sql"), selected_params
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("report", "sql"), list(get_reports_with_sql()))
@pytest.mark.parametrize("warehouse", WAREHOUSES)
def test_report_matches_reference_sql(comparisons, warehouse, report, sql):
    comparisons[warehouse, report, sql].result()
