"""Test reports and audits against hand-calculated results on small synthetic inputs: ties, boundaries and nulls."""

import math
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from tallymill.cli import discover_queries
from tallymill.schemas import (
    CUSTOMER_SUMMARY_SCHEMA,
    DELIVERY_SCHEMA,
    FACT_SCHEMA,
    PRODUCT_SUMMARY_SCHEMA,
)
from tests.support import RUN_TIME, raw_lines, rows_of, staging_lines, table

CANCELLATION_FIELDS = {"is_cancellation": True, "invoice_no": "C9"}


@pytest.fixture
def result(spark, tmp_path):
    """Provide a function that runs a built-in query on the given tables and returns its sorted rows."""

    def run_query(query_name: str, **tables) -> list[tuple]:
        for table_name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{table_name}.parquet"))
        return rows_of(discover_queries()[query_name](spark, str(tmp_path)))

    return run_query


@pytest.fixture
def report(spark, result):
    return lambda query_name, *lines: result(
        query_name, staging_lines=staging_lines(spark, *lines)
    )


def make_dated_line(
    month: int, day: int = 1, hour: int = 9, year: int = 2024, **fields
) -> dict:
    return {"invoice_date": datetime(year, month, day, hour), **fields}


def test_invoice_totals_use_attributes_of_first_complete_line_even_if_null(report):
    actual = report(
        "invoice_totals",
        make_dated_line(1, quantity=None, customer_id=1),
        make_dated_line(3, customer_id=None, stock_code=None),
        make_dated_line(2, quantity=-3),
        *[make_dated_line(2, invoice_no="2", country=None)] * 2,
    )
    assert actual == [
        ("1", datetime(2024, 2, 1, 9), None, "France", False, 2, 1, -2, -5, False),
        ("2", datetime(2024, 2, 1, 9), 7, None, False, 2, 1, 2, 5, True),
    ]


def test_cancellation_matches_latest_purchase_at_or_before_it(report):
    actual = report(
        "cancellation_matching",
        make_dated_line(2, 1, 23, invoice_no="a"),
        make_dated_line(2, 1, 23, **CANCELLATION_FIELDS, quantity=-2),
        make_dated_line(2, 1, 23, invoice_no="b", quantity=2),
        make_dated_line(2, 2, 0, quantity=0),
        make_dated_line(2, 2, 1, **CANCELLATION_FIELDS, quantity=-3),
        make_dated_line(1, **CANCELLATION_FIELDS),
        make_dated_line(2, customer_id=None),
        make_dated_line(3, **CANCELLATION_FIELDS, customer_id=None),
    )
    assert actual == [
        (2, "C9", 7, "A", 3, "b", 0, False),
        (5, "C9", 7, "A", 3, "b", 1, True),
        (6, "C9", 7, "A", None, None, None, None),
        (8, "C9", None, "A", None, None, None, None),
    ]


def test_rollup_separates_null_country_from_totals_and_counts_distinct_invoices(report):
    anonymous_line = make_dated_line(
        2, 2, **CANCELLATION_FIELDS, quantity=-1, country=None, customer_id=None
    )
    actual = report(
        "revenue_calendar_rollup",
        make_dated_line(2, 1),
        make_dated_line(2, 2),
        anonymous_line,
    )
    null_country_row = (False, None, 1, 1, 0, -2.5, 0)
    period_totals = [
        null_country_row,
        (False, "France", 2, 1, 1, 5, 5),
        (True, None, 3, 2, 1, 2.5, 5),
    ]
    assert actual == [
        *((period, *row) for period in ("2024", "2024-02") for row in period_totals),
        ("2024-02-01", False, "France", 1, 1, 1, 2.5, 2.5),
        ("2024-02-01", True, None, 1, 1, 1, 2.5, 2.5),
        ("2024-02-02", *null_country_row),
        ("2024-02-02", False, "France", 1, 1, 1, 2.5, 2.5),
        ("2024-02-02", True, None, 2, 2, 1, 0, 2.5),
        *(("all", *row) for row in period_totals),
    ]


def test_restatements_are_grouped_by_utc_load_month(report):
    actual = report(
        "late_arrival_restatement",
        make_dated_line(2, loaded_at_utc=datetime(2023, 12, 31, 23, tzinfo=UTC)),
        make_dated_line(
            2, loaded_at_utc=datetime(2024, 3, 1, 0, tzinfo=UTC), **CANCELLATION_FIELDS
        ),
        make_dated_line(2, quantity=4),
    )
    assert [row[1:] for row in actual] == [
        (date(2023, 12, 1), -2, 1, 2.5, 2.5),
        (date(2024, 3, 1), 1, 1, 0, 2.5),
        (date(2025, 3, 1), 13, 1, 10, 12.5),
    ]


def test_top_products_break_ties_by_code_and_include_previous_rank_outside_top_five(
    report,
):
    january_lines = [make_dated_line(1, stock_code=code) for code in "aEDCBA"]
    actual = report(
        "top_products_per_country_month",
        *january_lines,
        make_dated_line(2, stock_code="a", quantity=-1),
        make_dated_line(2, country=None),
        make_dated_line(4, stock_code="a"),
    )
    assert [(row[1].month, *row[2:]) for row in actual] == [
        *((1, rank, code, 2.5, None) for rank, code in enumerate("ABCDE", 1)),
        (2, 1, "a", -2.5, 6),
        (4, 1, "a", 2.5, None),
    ]


def test_rolling_revenue_window_spans_days_not_rows(report):
    revenue_by_day = {1: 1, 7: 2, 8: 4, 28: 8, 29: 16}
    sales = (
        make_dated_line(1, day, line_total=amount)
        for day, amount in revenue_by_day.items()
    )
    actual = report(
        "product_rolling_revenue", *sales, make_dated_line(1, 9, **CANCELLATION_FIELDS)
    )
    assert [(row[1].day, *row[3:]) for row in actual] == [
        (1, 1, 1, 1, 1),
        (7, 2, 3, 3, 3),
        (8, 4, 6, 7, 7),
        (28, 8, 8, 15, 15),
        (29, 16, 24, 30, 31),
    ]


def test_abc_classes_change_at_exactly_80_and_95_percent(report):
    amounts = {"P": 80, "R": 7.5, "Q": 7.5, "S": 5, "zero": 0, "loss": -9}
    assert report(
        "product_abc_classes",
        *({"stock_code": c, "line_total": a} for c, a in amounts.items()),
    ) == [
        ("P", 80, 1, 80, "A"),
        ("Q", 7.5, 2, 87.5, "B"),
        ("R", 7.5, 3, 95, "B"),
        ("S", 5, 4, 100, "C"),
    ]


def test_price_outliers_differ_from_lower_median_by_more_than_factor_of_five(report):
    actual = report(
        "unit_price_outliers",
        *({"unit_price": p} for p in (1.99, 2, 10, 20, 50, 50.01, 0, -1)),
    )
    assert actual == [
        (1, "1", "A", Decimal("1.99"), 10, "low"),
        (6, "1", "A", Decimal("50.01"), 10, "high"),
    ]


def test_elasticity_requires_thirty_priced_purchases_with_nonzero_variance(report):
    demand_curve = [
        {"unit_price": price, "quantity": 16 // price**2} for price in (1, 2, 4)
    ] * 10
    small_sample = [
        {**line, "stock_code": "B"} for line in [*demand_curve[1:], {"unit_price": 0}]
    ]
    constant_demand = [
        {**line, "stock_code": "C", "quantity": 1} for line in demand_curve
    ]
    ((*counts, slope, intercept, r_squared),) = report(
        "price_elasticity", *demand_curve, *small_sample, *constant_demand
    )
    assert counts == ["A", 30, 3] and (slope, intercept, r_squared) == pytest.approx(
        (-2, math.log(16), 1)
    )


def test_batch_audit_orders_by_load_time_then_batch_id(report):
    earlier_load_time = datetime(2024, 5, 1, tzinfo=UTC)
    actual = report(
        "staging_batch_audit",
        {"batch_id": "b", "invoice_date": None, "line_total": None},
        make_dated_line(3, batch_id="c"),
        make_dated_line(2, batch_id="a"),
        make_dated_line(1, batch_id="c", loaded_at_utc=earlier_load_time),
    )
    assert actual == [
        (
            "a",
            RUN_TIME,
            1,
            3,
            3,
            datetime(2024, 2, 1, 9),
            datetime(2024, 2, 1, 9),
            2.5,
            3,
        ),
        ("b", RUN_TIME, 1, 1, 1, None, None, 0, 4),
        (
            "c",
            earlier_load_time,
            2,
            2,
            4,
            datetime(2024, 1, 1, 9),
            datetime(2024, 3, 1, 9),
            5,
            2,
        ),
    ]


def test_duplicate_batches_require_same_lines_and_occurrence_counts(report):
    x = {}
    y = {"description": None, "line_total": None}
    batches = {"z": [x, x, y], "again": [y, x, x], "part": [x, y], "other": [x, y, y]}
    lines = (
        {**line, "batch_id": batch_id}
        for batch_id, batch in batches.items()
        for line in batch
    )
    assert report("double_loaded_batches", *lines) == [("again", "z", 3, 5)]


def test_summary_audits_detect_duplicate_keys_missing_keys_and_drift(spark, result):
    def make_df(schema: str, columns: str, *rows: tuple):
        return table(spark, schema, [dict(zip(columns.split(), row)) for row in rows])

    metrics = "total_order_lines net_quantity net_revenue"
    tables = {
        "stored_fact": make_df(
            FACT_SCHEMA,
            "fact_sales_id stock_code customer_id quantity line_total is_cancellation",
            (1, "A", 7, 2, 5, False),
            (2, "A", 8, -1, -2, True),
            (3, "a", None, 1, None, None),
        ),
        "stored_products": make_df(
            PRODUCT_SUMMARY_SCHEMA,
            f"product_summary_id stock_code {metrics}",
            (1, "A", 2, 2, 5),
            (4, "A", 2, None, Decimal("5.01")),
            (2, None, 9, 9, 9),
            (3, None, 9, 9, 9),
        ),
        "stored_customers": make_df(
            CUSTOMER_SUMMARY_SCHEMA,
            f"customer_summary_id customer_id {metrics}",
            (1, 7, 1, 2, 5),
            (2, 9, 3, 0, 0),
        ),
    }
    assert result("summary_duplicate_keys", **tables) == [
        ("product", None, 2, 2, 3),
        ("product", "A", 2, 1, 4),
    ]
    assert result("summary_missing_keys") == [
        ("customer", "8", 1, -2),
        ("product", "a", 1, 0),
    ]
    assert result("summary_drift_audit") == [
        ("customer", 2, "total_order_lines", "9", 3, 0),
        ("product", 4, "net_quantity", "A", None, 2),
        ("product", 4, "net_revenue", "A", Decimal("5.01"), 5),
    ]


def test_duplicate_deliveries_require_identical_bytes_and_include_empty_files(
    spark, result
):
    files = [
        (5, "x", b""),
        (2, "X", b""),
        (9, "x", b""),
        (3, "y", b"a\n"),
        (4, "y", b"a\r\n"),
    ]
    files_df = table(
        spark,
        DELIVERY_SCHEMA,
        [(file_id, path, RUN_TIME, content) for file_id, path, content in files],
    )
    empty_sha256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert result("duplicate_deliveries", csv_files=files_df) == [
        (empty_sha256, 0, 3, 2, 2, 9)
    ]


def test_rebuild_plan_never_matches_null_hashes_and_flags_any_count_mismatch(
    spark, result
):
    def raw_json(path: str, digest: str) -> str:
        return f'{{"stage": "raw", "raw_path": "{path}", "source_sha256": {digest}, "row_count": 3}}'

    def trusted_json(path: str, digest: str, valid_count: int = 2) -> str:
        counts = f'"row_count_read": 3, "row_count_valid": {valid_count}, "row_count_rejected": 1'
        return f'{{"stage": "trusted", "raw_path": "{path}", "raw_sha256": {digest}, {counts}}}'

    bodies = [
        raw_json("a", '"1"'),
        raw_json("b", '"1"'),
        raw_json("c", "null"),
        raw_json("d", '"1"'),
    ]
    bodies += [
        trusted_json("a", '"1"'),
        trusted_json("a", '"0"', 9),
        trusted_json("b", '"1"'),
        trusted_json("b", '"1"', 1),
    ]
    # The last manifest is deliberately truncated to produce malformed JSON.
    bodies += [trusted_json("c", "null"), trusted_json("d", '"1"')[:-1]]
    manifests_df = table(
        spark, "manifest_path string, body string", zip("0123456789", bodies)
    )
    assert result("trusted_rebuild_plan", run_manifests=manifests_df) == [
        ("0", "a", 2, "skip", True),
        ("1", "b", 2, "skip", False),
        ("2", "c", 1, "rebuild", None),
        ("3", "d", 0, "build", None),
    ]


def test_dates_are_corrected_only_in_unambiguously_month_first_files(spark, result):
    files = {
        "day": ["13/1/2024", "1/2/2024"],
        "mixed": ["13/1/2024", "1/13/2024", "1/2/2024"],
        "month": [
            "1/13/24",
            "1/2/2024 9:30",
            "3/3/2024",
            "2024-01-02",
            "2/30/2024",
            None,
        ],
        "unsure": ["1/2/2024"],
    }
    raw_df = raw_lines(
        spark,
        *(
            {"source_file": name, "invoicedate": text}
            for name in files
            for text in files[name]
        ),
    )
    assert result("date_order_audit", raw_lines=raw_df) == [
        ("day", 1, 0, 1, "day_first", 0),
        ("mixed", 1, 1, 1, "mixed", 0),
        ("month", 0, 1, 1, "month_first", 1),
        ("unsure", 0, 0, 1, "unknown", 0),
    ]
    assert result("correct_misread_dates") == [
        (7, "month", datetime(2024, 2, 1, 9, 30), datetime(2024, 1, 2, 9, 30))
    ]


def test_column_profile_distinguishes_missing_from_unparseable_values(spark, result):
    values = zip(
        ["12", "12.0", "1.5", "NA", " ", None], ["a", " A ", "😀😀", "NULL", "", "a"]
    )
    raw_df = raw_lines(
        spark,
        *(
            {"quantity": qty, "stockcode": code, "country": None}
            for qty, code in values
        ),
    )
    profile = {
        column: metrics
        for column, *metrics in result("raw_column_profile", raw_lines=raw_df)
    }
    assert len(profile) == 8
    assert profile["quantity"] == [3, 1, 2, 5, 1, 4]
    assert profile["stockcode"] == [2, 0, 4, 5, 2, 4]
    assert profile["country"] == [6, 0, 0, 0, 0, 0]
