"""Every Spark query with a DuckDB SQL reference returns the same rows as that reference."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import LARGE_DATA_CONF, assert_same_rows, run_sql
from tillbook.plans.catalog import named_queries
from tillbook.session import settings

QUERIES = named_queries()
STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if find_spec(f"{query.__module__}_sql")
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}
MAX_CONCURRENT_QUERIES = 6


def compare(spark: SparkSession, data_dir: Path, name: str) -> None:
    columns, expected = run_sql(data_dir, STATEMENTS[name])
    result_df = QUERIES[name](spark, str(data_dir))
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)


@pytest.fixture(
    scope="module", params=["sample", "awkward as if large", "extreme", "empty"]
)
def comparisons(
    request, spark, sample_data, awkward_data, extreme_data, empty_data
) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons on one dataset concurrently, since each mostly waits on query planning."""
    data_dirs = {
        "sample": sample_data / "sf0.001",
        "extreme": extreme_data,
        "empty": empty_data,
    }
    data_dir = data_dirs.get(request.param, awkward_data)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    query_names = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]
    with settings(
        spark, LARGE_DATA_CONF if data_dir == awkward_data else {}
    ), ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        yield {
            name: pool.submit(compare, spark, data_dir, name) for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
