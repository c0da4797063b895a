"""Test approximate aggregations and sampling against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import fmean

import pytest

from tallymill.reports import estimates, invoices, queries, sql
from tallymill.sources.tables import read_staging
from tests.support import get_data_dir, rows_of, run_sql


@pytest.fixture(params=["given", "lopsided"])
def folder(request, lopsided_data):
    return get_data_dir("sf0.1") if request.param == "given" else lopsided_data


def assert_estimates_close(
    actual: list[tuple], exact: list[tuple], max_relative_error: float
) -> None:
    """Assert exact keys and line counts, with 95% of each column's estimates within 5% and all within ``max_relative_error``."""
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    for column in range(2, len(exact[0])):
        errors = [
            (abs(row[column] - exact_row[column]), exact_row[column])
            for row, exact_row in zip(actual, exact)
        ]
        assert (
            fmean(error <= max(2, 0.05 * expected) for error, expected in errors)
            >= 0.95
        )
        assert all(
            error <= (max(5, max_relative_error * expected) if expected else 0)
            for error, expected in errors
        )


def test_approx_product_reach_is_within_tolerance(spark, folder):
    exact = rows_of(run_sql(folder, sql.EXACT_PRODUCT_REACH))
    assert_estimates_close(
        rows_of(queries.approx_product_reach(spark, folder)), exact, 0.2
    )


def test_approx_active_customers_is_within_tolerance(spark, as_if_large, folder):
    exact = [
        (day, int(line_count), *counts)
        for day, line_count, *counts in rows_of(
            run_sql(folder, sql.EXACT_ACTIVE_CUSTOMERS)
        )
    ]
    assert_estimates_close(
        rows_of(queries.approx_active_customers(spark, folder)), exact, 0.15
    )


def test_approx_invoice_value_quantiles_are_within_rank_tolerance(spark, folder):
    exact = dict(rows_of(run_sql(folder, sql.SORTED_INVOICE_VALUES)))
    actual = rows_of(queries.approx_invoice_value_quantiles(spark, folder))
    assert [row[0] for row in actual] == list(exact)
    for country, count, min_value, *quantiles, max_value in actual:
        values = exact[country]
        assert (count, min_value, max_value, quantiles) == (
            len(values),
            values[0],
            values[-1],
            sorted(quantiles),
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )


def assert_heavy_hitters(actual: list[tuple], exact: dict, total_rows: int) -> None:
    reported = {(key_type, value): count for key_type, value, count in actual}
    assert {
        key for key, count in exact.items() if count >= 0.002 * total_rows
    } <= reported.keys()
    assert all(
        exact[key] >= 0.001 * total_rows >= abs(count - exact[key])
        for key, count in reported.items()
    )


def test_heavy_hitters_are_within_tolerance(spark, folder):
    exact = {
        (key_type, value): count
        for key_type, value, count in rows_of(run_sql(folder, sql.LINES_PER_KEY))
    }
    assert_heavy_hitters(
        rows_of(queries.approx_heavy_keys(spark, folder)),
        exact,
        read_staging(spark, folder).count(),
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    customer_id_expr = "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1100 = 1 THEN -2 ELSE id END AS customer_id"
    lines = spark.range(550_000).selectExpr(
        "id AS stg_id", "string(NULL) AS stock_code", customer_id_expr
    )
    exact = Counter({("customer_id", "-1"): 1100, ("customer_id", "-2"): 500})
    assert_heavy_hitters(rows_of(estimates.find_heavy_hitters(lines)), exact, 550_000)


def test_audit_sample_has_exact_size_and_is_unbiased_and_deterministic(spark, folder):
    population = rows_of(run_sql(folder, sql.COUNTRY_INVOICES))
    sample = rows_of(queries.audit_sample_invoices(spark, folder))
    assert set(sample) <= set(population) and len(set(sample)) == len(sample)
    assert Counter(row[0] for row in sample) == {
        row[0]: math.ceil(row[2] / 50) for row in population
    }

    relative_ranks = [
        (bisect_left(population, row) - bisect_left(population, row[:1]) + 0.5) / row[2]
        for row in sample
    ]
    assert abs(fmean(relative_ranks) - 0.5) <= 1.5 / math.sqrt(len(sample))
    assert (
        rows_of(
            invoices.audit_sample(
                read_staging(spark, folder).repartition(3, "quantity")
            )
        )
        == sample
    )
