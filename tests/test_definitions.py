"""Check that every query with an exact result matches its reference SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetpulse.catalog import QUERIES
from fleetpulse.definitions import get_sql_definition
from tests.support.compare import assert_matches_sql_definition

QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_sql_definition(query)
]
FLEET_FIXTURES = ["odd_fleet", "small_fleet", "no_fleet"]


@pytest.fixture(scope="module", params=FLEET_FIXTURES)
def comparisons(spark, request):
    """Run the selected comparisons on one fleet dataset and return futures by query name.

    These small Spark jobs finish much faster when run concurrently.
    """
    data_dir = request.getfixturevalue(request.param)

    def compare_to_sql(query):
        assert_matches_sql_definition(query(spark, data_dir), query, data_dir)

    selected_query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_query_matches_its_definition
        and item.callspec.params["comparisons"] == request.param
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(compare_to_sql, QUERIES[name])
            for name in selected_query_names
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_its_definition(comparisons, name):
    comparisons[name].result()
