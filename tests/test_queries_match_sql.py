"""Compare every query that has an exact result with its reference SQL on three datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from issuemill.operators.groups import BROADCAST_BYTES_SETTING, SLICE_ROWS_SETTING
from issuemill.queries import get_available_queries
from issuemill.queries.sql import get_duckdb_sql, list_sql_queries
from issuemill.storage.tables import BUCKET_ROWS_SETTING
from tests.support import assert_matches_sql, settings

# Force small tables down the large-scale code paths: groups are sliced and nothing is broadcast.
LARGE_SCALE_SETTINGS = {
    SLICE_ROWS_SETTING: "4",
    BROADCAST_BYTES_SETTING: "0",
    BUCKET_ROWS_SETTING: "30",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark):
    """Run the selected comparisons on one dataset concurrently and return futures by query name."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    query_names = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]

    def compare(name):
        assert_matches_sql(
            get_available_queries()[name](spark, data_dir),
            get_duckdb_sql(name),
            data_dir,
        )

    with settings(spark, LARGE_SCALE_SETTINGS if request.param == "awkward" else {}):
        with ThreadPoolExecutor(6) as pool:
            return {name: pool.submit(compare, name) for name in query_names}


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
