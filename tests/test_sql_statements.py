"""Check that every query with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import assert_matches_sql
from wardbook.catalog import QUERIES
from wardbook.plans.sql_statements import build_sql_statement, find_sql_files

SQL_QUERY_NAMES = sorted(find_sql_files())


def compare(spark, folder, name):
    assert_matches_sql(QUERIES[name](spark, folder), folder, build_sql_statement(name))


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""
    selected_tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(compare, spark, data_dir, name) for name in query_names
        }


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
