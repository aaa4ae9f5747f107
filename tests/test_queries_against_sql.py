"""Tests that every entry point with a SQL equivalent matches DuckDB on the same input tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import samples
from tests.compare import LARGE_DATA_CONF, assert_matches_sql
from tests.sql_cases import CASES
from vinledger.queries import audits, pricing

# Entry points that read only the three source tables, which the generated samples provide.
SOURCE_QUERIES = [
    query
    for query in CASES
    if query.__module__ != audits.__name__ and query is not pricing.event_value_outliers
]


@pytest.fixture(scope="module")
def inputs(spark, data_dir, tmp_path_factory):
    """Return the Spark session and input directory for each test dataset."""
    large_data_session = spark.newSession()
    for key, value in LARGE_DATA_CONF.items():
        large_data_session.conf.set(key, value)
    dirty_dir = samples.write_dirty_exports(tmp_path_factory.mktemp("hostile"), seed=1)
    empty_dir = tmp_path_factory.mktemp("empty")
    for kind in ("export", "monthly"):
        samples.write_exports(empty_dir, samples.make_catalogue([]), kind)
    return {
        "supplied": (spark, data_dir),
        "hostile": (large_data_session, dirty_dir),
        "empty": (spark, str(empty_dir)),
    }


@pytest.fixture(scope="module")
def comparisons(request, inputs):
    """Run the selected cases concurrently, since one small query leaves most cores idle."""

    def compare(tables, query):
        session, input_dir = inputs[tables]
        assert_matches_sql(query(session, input_dir), CASES[query], input_dir)

    selected = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(4)
    yield {item.name: pool.submit(compare, **item.callspec.params) for item in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("tables", "query"),
    [
        *(("supplied", query) for query in CASES),
        *(
            (tables, query)
            for tables in ("hostile", "empty")
            for query in SOURCE_QUERIES
        ),
    ],
)
def test_spark_result_matches_duckdb(request, comparisons, tables, query):
    comparisons[request.node.name].result()
