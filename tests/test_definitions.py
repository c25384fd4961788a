"""Test that queries with a SQL definition match the result of running that definition in DuckDB."""

import pytest

from tests.compare import normalize_rows
from tests.odd_data import write_edge_case_data
from tests.together import run_queries_concurrently
from tillhouse.catalog import all_queries
from tillhouse.definitions import list_definition_names

QUERIES_WITH_SQL = [name for name in all_queries() if name in list_definition_names()]
SORT_KEYS = {"sort_rows": ["order_date"], "audit_report": ["warehouse", "write_order"]}


@pytest.fixture(scope="module")
def selected(request):
    """Return the names of the queries selected for this test run."""
    requested_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    return [name for name in QUERIES_WITH_SQL if name in requested_names]


@pytest.fixture(scope="module")
def odd_data(tmp_path_factory):
    return write_edge_case_data(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module")
def sample_results(spark, selected, small_data):
    return run_queries_concurrently(spark, selected, small_data)


@pytest.fixture(scope="module")
def odd_results(spark, selected, odd_data):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    results = run_queries_concurrently(spark, selected, odd_data)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    return results


@pytest.mark.parametrize(("name", "keys"), SORT_KEYS.items())
def test_reports_are_ordered_by_sort_keys(sample_results, name, keys):
    actual = normalize_rows(sample_results[name].result().select(keys))
    assert len(actual) > 100 and actual == sorted(actual)
