"""Verify that every built-in query with reference SQL returns exactly the same result as that SQL."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallymill.analytics.sql import (
    CUSTOMER_SUMMARY_WITHOUT_IDS,
    FACT_SALES_WITHOUT_IDS,
    PRODUCT_SUMMARY_WITHOUT_IDS,
)
from tallymill.cli import discover_queries
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    get_executed_plan,
    settings,
)

QUERIES = discover_queries()
SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)

# The first column of these queries is a surrogate key that may be assigned in any order.
SURROGATE_KEY_QUERIES = {
    "fact_sales_build": FACT_SALES_WITHOUT_IDS,
    "product_sales_summary": PRODUCT_SUMMARY_WITHOUT_IDS,
    "customer_sales_summary": CUSTOMER_SUMMARY_WITHOUT_IDS,
}


def statement_of(name: str) -> str | None:
    package = QUERIES[name].__module__.removesuffix(".queries")
    return getattr(
        importlib.import_module(f"{package}.sql"),
        name.upper(),
        SURROGATE_KEY_QUERIES.get(name),
    )


QUERIES_WITH_SQL = list(filter(statement_of, QUERIES))


def assert_matches_reference_sql(result, data_dir: str, name: str) -> None:
    if name in SURROGATE_KEY_QUERIES:
        assert (
            sorted(result[0].to_pylist()) == list(range(1, len(result) + 1))
            and result[0].type == "int64"
        )
        result = result.remove_column(0)
    assert_matches_sql(result, data_dir, statement_of(name))


@pytest.fixture(scope="module")
def run_selected(spark, request):
    """Run a test's selected queries concurrently, since each is too small to use all available cores."""

    def run_query(name: str, data_dir: str):
        result_df = QUERIES[name](spark, data_dir)
        assert not [
            operator
            for operator in SLOW_OPERATORS
            if operator in get_executed_plan(result_df)
        ]
        return result_df.toArrow()

    def run_queries(test_func, data_dir: str) -> dict:
        names = [
            item.callspec.params["name"]
            for item in request.session.items
            if item.function is test_func
        ]
        with ThreadPoolExecutor(6) as pool:
            return {name: pool.submit(run_query, name, data_dir) for name in names}

    return run_queries


@pytest.fixture(scope="module")
def on_tables(run_selected, data):
    return run_selected(test_on_the_tables, data)


@pytest.fixture(scope="module")
def on_lopsided(spark, run_selected, lopsided_data):
    with settings(spark, LARGE_DATA_CONF):
        return run_selected(test_on_hot_keys_and_nulls, lopsided_data)


@pytest.fixture(scope="module")
def on_empty(run_selected, empty_data):
    return run_selected(test_on_empty_tables, empty_data)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_on_the_tables(on_tables, data, name):
    assert_matches_reference_sql(on_tables[name].result(), data, name)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_on_hot_keys_and_nulls(on_lopsided, lopsided_data, name):
    assert_matches_reference_sql(on_lopsided[name].result(), lopsided_data, name)


@pytest.mark.parametrize("name", QUERIES)
def test_on_empty_tables(on_empty, empty_data, name):
    result = on_empty[name].result()
    if name in QUERIES_WITH_SQL:
        assert_matches_reference_sql(result, empty_data, name)
    else:
        assert result.num_rows == {
            "analytics_table_statistics": 37,
            "csv_to_quality_report": 16,
        }.get(name, 0)
