"""Test that jobs succeed on empty input and return empty tables or zero counts."""

import pytest

from tests.odd_data import write_edge_case_data
from tests.together import run_queries_concurrently
from tillhouse.catalog import all_queries

# These reports return one row per table or column, even when the input is empty.
EXPECTED_ROW_COUNTS = {
    "silver_refresh": 4,
    "gold_refresh": 5,
    "append_audit": 4,
    "coercion_report": 11,
    "column_profile": 29,
    "revenue_reconciliation": 4,
}
JOBS = [
    name
    for name, query in all_queries().items()
    if not query.__module__.endswith(("functions.queries", "operators.queries"))
]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    return run_queries_concurrently(
        spark, JOBS, write_edge_case_data(tmp_path_factory.mktemp("empty"), size=0)
    )


@pytest.mark.parametrize("name", JOBS)
def test_row_count_on_empty_input(results, name):
    assert results[name].result().num_rows == EXPECTED_ROW_COUNTS.get(name, 0)
