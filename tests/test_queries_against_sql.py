"""Check queries against their DuckDB reference SQL on sample, edge-case and empty tables."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from pulsemill.plans.catalog import discover_queries
from tests.support import WarehouseBuilder, assert_same_rows, run_sql

QUERIES = discover_queries()


def get_reference_sql(query_name: str) -> str | None:
    module_name = f"{QUERIES[query_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query_name.upper(), None)


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not get_reference_sql(name)]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark, samples, awkward_tables, tmp_path_factory):
    """Run the selected comparisons concurrently, as one query on small tables underuses Spark."""
    folder = {
        "sample": str(samples / "sf0.01"),
        "awkward": awkward_tables.folder,
        "empty": WarehouseBuilder(spark, tmp_path_factory.mktemp("empty")).folder,
    }[request.param]

    def assert_matches_sql(name: str) -> None:
        assert_same_rows(
            QUERIES[name](spark, folder), run_sql(folder, get_reference_sql(name))
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    query_names = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]
    executor = ThreadPoolExecutor(4)
    yield {name: executor.submit(assert_matches_sql, name) for name in query_names}
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_reference_sql_handles_empty_tables(spark, tables, name):
    expected_counts = {
        "aa_split_check": 1,
        "metric_sensitivity": 4,
        "like_rate_regression": 6,
    }
    expected_counts["poisson_bootstrap_ctr"] = 2000
    assert len(QUERIES[name](spark, tables.folder).collect()) == expected_counts.get(
        name, 0
    )
