import json
import math
from datetime import datetime
from decimal import Decimal

import duckdb
import pytest

from tallymill.analytics.fact import FACT_TABLE
from tallymill.analytics.summaries import CUSTOMER_SUMMARY_TABLE, PRODUCT_SUMMARY_TABLE
from tallymill.quality import faults, queries
from tallymill.quality.custom import QueryCheck, run_query_checks
from tallymill.quality.report import (
    Check,
    QualityGateClosed,
    Report,
    Result,
    Rule,
    normalize,
    read_verdict,
)
from tallymill.quality.suite import AggregateCheck, run_suite, standard_checks
from tallymill.staging.table import STAGING
from tests.support import RUN_TIME, rows_of, run_sql, staging_lines

CHECK_NAMES = [check.name for check in standard_checks(RUN_TIME)]


def make_tables(spark, *lines: dict) -> dict:
    staging_df = staging_lines(spark, *lines)
    return {
        STAGING: staging_df,
        FACT_TABLE: staging_df.selectExpr(
            "*", "date(invoice_date) AS invoice_date_date"
        ),
        PRODUCT_SUMMARY_TABLE: staging_df.select("stock_code").dropna().distinct(),
        CUSTOMER_SUMMARY_TABLE: staging_df.select("customer_id").dropna().distinct(),
    }


def get_status_and_failed_checks(spark, tables: dict) -> tuple[str, list[int]]:
    report = run_suite(spark, tables.__getitem__, RUN_TIME)
    return report.status, [CHECK_NAMES.index(name) + 1 for name in report.failed()]


@pytest.mark.parametrize(
    ("lines", "status", "places"),
    [
        ([{"line_total": 2.51}, {"stock_code": None}], "PASS", []),
        (
            [
                {"invoice_date": datetime(2005, 1, 1)},
                {"invoice_date": datetime(2025, 3, 2)},
            ],
            "PASS",
            [],
        ),
        ([], "FAIL", [1, 2, 8, 16]),
        ([{"country": None}], "FAIL", [3]),
        ([{"quantity": None}], "FAIL", [3, 4, 5, 6]),
        ([{"line_total": 2.52}], "FAIL", [5, 6]),
        ([{"invoice_date": datetime(2025, 3, 2, 0, 0, 1)}], "WARN", [13]),
        ([{"unit_price": -1.0}], "WARN", [14]),
        ([{"quantity": -1}], "WARN", [15]),
        ([{"customer_id": None}], "WARN", [16]),
    ],
)
def test_invalid_lines_fail_only_relevant_checks(spark, lines, status, places):
    assert get_status_and_failed_checks(spark, make_tables(spark, *lines)) == (
        status,
        places,
    )


def test_inconsistent_tables_fail_only_relevant_checks(spark):
    valid_tables = make_tables(spark, {}, {"stock_code": "B", "customer_id": 8})
    partial_tables = make_tables(spark, {})
    duplicated_tables = {
        name: valid_tables[name].union(valid_tables[name])
        for name in (PRODUCT_SUMMARY_TABLE, CUSTOMER_SUMMARY_TABLE)
    }
    assert get_status_and_failed_checks(
        spark, {**valid_tables, **duplicated_tables}
    ) == ("FAIL", [9, 10])
    assert get_status_and_failed_checks(
        spark, {**partial_tables, FACT_TABLE: valid_tables[FACT_TABLE]}
    ) == ("FAIL", [7, 11, 12])


def test_check_error_does_not_affect_other_checks(spark):
    tables = make_tables(spark, {})
    del tables[CUSTOMER_SUMMARY_TABLE]
    raising_check = AggregateCheck(
        17,
        "crashes",
        "warning",
        None,
        Rule(">", 0),
        STAGING,
        "max(int(raise_error(country)))",
    )
    report = run_suite(spark, tables.__getitem__, RUN_TIME, [raising_check])
    errors = {
        result.check.id: result.error for result in report.results if not result.passed
    }
    assert (
        list(errors) == [10, 12, 16, 17]
        and CUSTOMER_SUMMARY_TABLE in errors[10]
        and "France" in errors[17]
    )


def test_report_preserves_order_and_nulls_and_gate_raises_only_on_fail(spark, tmp_path):
    path = tmp_path / "report.json"
    rule = Rule("==", 0)
    warn_report = Report(
        RUN_TIME, [Result(Check(1, "w", "warning", None, rule), error="broken")]
    )
    fail_report = Report(
        RUN_TIME,
        [*warn_report.results, Result(Check(2, "c", "critical", "text", rule), 3)],
    )
    for report in (warn_report, fail_report):
        report.save(spark, str(path))
    assert rows_of(read_verdict(spark, str(path))) == [
        (RUN_TIME, "FAIL", 2, 0, 2, 1, 1, 1)
    ]
    assert json.loads(path.read_text())["checks"][0] == {
        "id": 1,
        "name": "w",
        "severity": "warning",
        "description": None,
        "status": "fail",
        "observed_value": None,
        "expected_rule": {"operator": "==", "value": 0},
        "error": "broken",
    }
    warn_report.gate()
    with pytest.raises(QualityGateClosed, match="c"):
        fail_report.gate()


def test_report_with_non_finite_numbers_is_valid_json(spark, tmp_path):
    check = Check(1, "ratio", "critical", None, Rule("<", math.inf))
    report = Report(
        RUN_TIME, [Result(check, value) for value in (math.nan, -math.inf, "text")]
    )
    report.save(spark, str(tmp_path / "report.json"))
    json.loads((tmp_path / "report.json").read_text(), parse_constant=pytest.fail)
    actual = [
        (repr(row.observed_number), row.status)
        for row in report.as_table(spark).collect()
    ]
    assert actual == [("nan", "fail"), ("-inf", "pass"), ("None", "fail")]


def test_value_normalization_and_rule_operators():
    values = [None, True, Decimal("2.00"), 0.5, " 1e2 ", "inf", "1_0", 2**60 + 1]
    assert list(map(repr, map(normalize, values))) == [
        "None",
        "1",
        "2",
        "0.5",
        "100",
        "'inf'",
        "'1_0'",
        str(2**60 + 1),
    ]
    operators = [">", ">=", "<", "<=", "==", "!=", "<>", None]

    def get_passing_operators(observed, value):
        return [
            operator
            for operator in operators
            if Rule(operator, value).holds_for(observed)
        ]

    assert get_passing_operators(1, 1) == [">=", "<=", "=="] and get_passing_operators(
        2, 1
    ) == [">", ">=", "!="]
    assert (
        get_passing_operators("text", 1) == get_passing_operators(1, None) == ["!="]
        and get_passing_operators(None, 1) == []
    )


def test_query_checks_are_read_only(spark, tmp_path):
    target = tmp_path / "written"
    valid_queries = {
        "SELECT id, -id FROM t ORDER BY id DESC;": 4,
        "WITH u AS (SELECT * FROM t) SELECT count(*) FROM u -- {all}": 5,
        "SELECT id FROM t WHERE id < 0": None,
    }
    invalid_queries = [
        f"INSERT OVERWRITE DIRECTORY '{target}' USING parquet SELECT 1",
        f"WITH u AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{target}' USING parquet SELECT * FROM u",
        "CREATE TEMP VIEW leaked AS SELECT 1",
        "SET spark.leaked = 1",
        "SELECT 1) UNION (SELECT 2",
        "SELECT 1; SELECT 2",
        "SELECT raise_error('stop') FROM t",
        " ",
        None,
    ]
    views = spark.catalog.listTables()
    checks = [
        QueryCheck(n, "same", "critical", None, Rule(">", 0), sql)
        for n, sql in enumerate([*valid_queries, *invalid_queries])
    ]
    results = run_query_checks(spark, {"t": spark.range(5)}, checks, RUN_TIME).results
    assert [(r.observed, r.error) for r in results[: len(valid_queries)]] == [
        (value, None) for value in valid_queries.values()
    ]
    assert all(
        result.error and not result.passed for result in results[len(valid_queries) :]
    )
    assert (
        not target.exists()
        and spark.catalog.listTables() == views
        and spark.conf.get("spark.leaked", None) is None
    )


def test_custom_quality_checks_match_duckdb(spark, data):
    results_by_rule_id = {
        row.rule_id: row for row in queries.custom_quality_checks(spark, data).collect()
    }
    rules = run_sql(data, "FROM check_rules").to_pylist()
    assert len(results_by_rule_id) == len(rules)
    for rule in rules:
        row = results_by_rule_id[rule["rule_id"]]
        try:
            column = run_sql(data, rule["sql_text"] or "no query").column(0).to_pylist()
        except duckdb.Error:
            assert (
                row.has_error,
                row.status,
                row.observed_number,
                row.observed_text,
            ) == (True, "fail", None, None)
            continue
        observed = normalize(column[0] if column else None)
        number, text = (
            (None, observed) if isinstance(observed, str) else (observed, None)
        )
        assert (row.observed_number, row.observed_text, row.error) == (
            pytest.approx(number),
            text,
            None,
        )
        assert (row.status == "pass") == Rule(
            rule["rule_operator"], rule["rule_value"]
        ).holds_for(observed)


def test_failed_batch_is_quarantined_in_full(spark, store):
    lines = [
        {},
        {"batch_id": "2", "unit_price": -1.0},
        {"batch_id": "3"},
        {"batch_id": "3", "country": None},
    ]
    batch_status_df = faults.gate_batches(staging_lines(spark, *lines), store, RUN_TIME)
    assert rows_of(batch_status_df.select("batch_id", "status")) == [
        ("1", "PASS"),
        ("2", "WARN"),
        ("3", "FAIL"),
    ]
    assert rows_of(store.read(faults.RELEASED).select("stg_id")) == [(1,), (2,)]
    assert rows_of(store.read(faults.QUARANTINE).select("stg_id")) == [(3,), (4,)]
