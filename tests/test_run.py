"""End-to-end tests of all five pipeline stages through the CLI."""

import hashlib
import json
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tallymill.analytics.summaries import CUSTOMER_SUMMARY_TABLE, PRODUCT_SUMMARY_TABLE
from tallymill.cli import main
from tallymill.plans import queries
from tallymill.plans.warehouse import Run, Warehouse, stages_between
from tallymill.quality.sql import FAULT_COUNTS
from tallymill.schemas import RAW_SCHEMA
from tallymill.sources.store import Draft, MissingInput
from tallymill.sql import AS_MONEY
from tallymill.trusted.sql import CLEANED_CTES
from tests.plain_csv import EXAMPLE, HEADER, read_stored_files
from tests.support import RUN_TIME, rows_of, run_sql, settings, table


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs the CLI on one CSV file and returns the exit code."""

    def run_cli(content: str, *options: str) -> int:
        (tmp_path / "sales.csv").write_text(content, "latin-1")
        path_args = [
            "--input",
            str(tmp_path / "sales.csv"),
            "--output",
            str(tmp_path / "out"),
        ]
        return main(["run", *path_args, "--run-time", "2025-03-01", *options])

    with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        yield run_cli


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "out"))


def read_report(warehouse: Warehouse) -> dict:
    with open(warehouse.report_path) as file:
        return json.load(file)


def test_example_csv_produces_expected_report_and_summaries(run, warehouse):
    assert run(EXAMPLE + "1010,A1,one, too many,1,1/3/2011,1.00,501,France\n") == 0

    report = read_report(warehouse)
    assert report["status"] == "WARN"
    assert [check["observed_value"] for check in report["checks"]] == [
        7,
        7,
        0,
        0,
        0,
        0,
        0,
        4,
        0,
        0,
        0,
        0,
        1,
        1,
        1,
        3,
    ]
    assert [row[0] for row in rows_of(warehouse.trusted.rejected())] == [8, 9, 10, 11]
    assert "one, too many" in warehouse.trusted.overlong().first().record

    products_df = warehouse.analytics.store.read(PRODUCT_SUMMARY_TABLE).drop(
        "first_invoice_date", "last_invoice_date"
    )
    assert [row[:-1] for row in rows_of(products_df)] == [
        (1, "A1", "Blue mug v3", 3, 3, 8, 10, Decimal("20.30"), Decimal("25.30")),
        (2, "ADJ", "Write-off", 1, 1, 1, 1, Decimal("-30.00"), Decimal("-30.00")),
        (3, "B2", None, 2, 2, -3, -3, Decimal("20.00"), Decimal("20.00")),
        (4, "D4", "Café pin", 1, 1, 1, 1, Decimal("0.12"), Decimal("0.12")),
    ]
    assert [
        row[1:-1]
        for row in rows_of(
            warehouse.analytics.store.read(CUSTOMER_SUMMARY_TABLE).drop(
                "last_order_date"
            )
        )
    ] == [
        (501, datetime(2011, 2, 1, 8, 26), 1, 2, 8, Decimal("35.30")),
        (502, datetime(2011, 2, 13, 9), 2, 2, 4, Decimal("10.00")),
        (503, datetime(2004, 6, 15, 12), 1, 1, 1, Decimal("0.12")),
    ]


def test_rerun_resumes_from_stored_layers_and_reloads_file_once(
    run, warehouse, tmp_path
):
    assert run(EXAMPLE, "--last", "load") == 0
    rerun = Run(
        warehouse,
        RUN_TIME + timedelta(hours=1),
        append=True,
        reload=[f"file:{tmp_path}/sales.csv"],
    )
    for skipped in (["trusted"], ["trusted", "load", "analytics"]):
        outcomes = rerun.execute("trusted", "analytics").outcomes
        assert [
            stage
            for stage, outcome in outcomes.items()
            if outcome.startswith("skipped")
        ] == skipped
    assert rerun.report is None
    customer = (
        warehouse.analytics.store.read(CUSTOMER_SUMMARY_TABLE)
        .filter("customer_id = 501")
        .first()
    )
    assert (
        customer.total_orders,
        customer.total_order_lines,
        customer.net_revenue,
    ) == (1, 4, Decimal("70.60"))


def sales(*invoices: int) -> str:
    return "\n".join(
        [HEADER, *(f"{invoice},A,Mug,1,1/2/2024,2.5,7,France" for invoice in invoices)]
    )


@pytest.fixture
def daily(spark, tmp_path, warehouse):
    """Provide a function that writes input files, runs the CLI through load and returns staged invoices in ID order."""
    (tmp_path / "inbox").mkdir()
    days = iter(range(10, 30))

    def run_cli(*options: str, **files: str) -> list[int]:
        for name, content in files.items():
            (tmp_path / f"inbox/{name}.csv").write_text(content)
        path_args = [
            "--input",
            str(tmp_path / "inbox"),
            "--output",
            str(tmp_path / "out"),
        ]
        assert (
            main(
                [
                    "run",
                    *path_args,
                    "--run-time",
                    f"2025-03-{next(days)}",
                    "--last",
                    "load",
                    *options,
                ]
            )
            == 0
        )
        ids, invoices = zip(
            *rows_of(warehouse.staging.lines().select("stg_id", "invoice_no"))
        )
        assert ids == tuple(range(1, len(ids) + 1))
        return list(map(int, invoices))

    with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        yield run_cli


def test_append_cleans_and_loads_only_new_and_changed_files(daily, warehouse, tmp_path):
    assert daily("--append", d1=sales(1, 2, 3)) == [1, 2, 3]
    assert daily("--append", d2=sales(4, 5)) == [1, 2, 3, 4, 5]
    manifest = warehouse.trusted.manifest()
    assert (manifest["files_cleaned"], manifest["row_count_valid"]) == (1, 5)
    assert warehouse.spark.read.parquet(manifest["output_parquet"]).count() == 2

    assert daily("--append", d1=sales(6)) == [1, 2, 3, 4, 5, 6]
    assert rows_of(warehouse.trusted.lines().select("invoice_no")) == [
        ("4",),
        ("5",),
        ("6",),
    ]
    assert daily("--append", "--force") == [1, 2, 3, 4, 5, 6]
    assert daily("--append", "--reload", str(tmp_path / "inbox/d2.csv")) == [
        1,
        2,
        3,
        4,
        5,
        6,
        4,
        5,
    ]
    assert daily() == [4, 5, 6]


def test_append_loads_remaining_rows_exactly_once_after_limit_or_failure(
    daily, monkeypatch
):
    assert daily("--limit", "3", d1=sales(1, 2), d2=sales(3, 4, 5), d3=sales(6)) == [
        1,
        2,
        3,
    ]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Draft, "commit", lambda *_: 1 / 0)
        daily("--append")
    assert daily("--append", "--limit", "1") == [1, 2, 3, 4]
    assert daily("--append") == [1, 2, 3, 4, 5, 6]


def test_rebuild_plan_detects_new_and_changed_files(daily, warehouse, tmp_path, capsys):
    def collect_plan() -> list[tuple]:
        return [
            row[1:]
            for row in rows_of(
                warehouse.rebuild_plan().select("raw_path", "action", "counts_agree")
            )
        ]

    daily(a=sales(9) + "\ntoo few\n1,2,3,4,5,6,7,8,too many", b=sales(1))
    assert collect_plan() == [("skip", True), ("skip", True)]
    daily("--last", "ingest", b=sales(2), c=sales(3))
    assert collect_plan() == [("skip", True), ("rebuild", None), ("build", None)]
    assert (
        main(["plan", "--output", str(tmp_path / "out")]) == 0
        and "rebuild: 1" in capsys.readouterr().out
    )


def test_raw_option_bypasses_ingest_and_respects_date_order(run, warehouse, tmp_path):
    (tmp_path / "_till.txt").write_text(sales(1))
    assert (
        run(
            "",
            "--raw",
            str(tmp_path / "_till.txt"),
            "--last",
            "trusted",
            "--date-order",
            "month-first",
        )
        == 0
    )
    assert warehouse.trusted.lines().first().invoice_date == datetime(2024, 1, 2)
    assert (
        warehouse.trusted.manifest()["raw_sha256"]
        == hashlib.sha256(sales(1).encode()).hexdigest()
    )
    assert not (tmp_path / "out/raw").exists()


def test_critical_check_failure_saves_report_and_exits_with_1(run, warehouse):
    assert run(f"{HEADER}\n1,A,Bead,100,1/2/2024,0.004,7,France\n") == 1
    failed_checks = [
        check["name"]
        for check in read_report(warehouse)["checks"]
        if check["status"] == "fail"
    ]
    assert failed_checks == [
        "staging_line_total_consistency",
        "analytics_fact_sales_line_total_consistency",
    ]


def test_run_stops_at_first_failed_stage(run, tmp_path, caplog):
    assert run(HEADER.lower()) == 1
    assert "missing_columns" in caplog.text and not (tmp_path / "out/staging").exists()


@pytest.mark.parametrize("stage", ["ingest", "trusted", "load", "analytics", "quality"])
def test_stage_raises_on_missing_input(warehouse, stage):
    with pytest.raises(MissingInput):
        Run(warehouse, RUN_TIME).execute(stage)


def test_stage_range_is_validated_before_execution(run, capsys, tmp_path):
    with pytest.raises(ValueError, match="Cannot run"):
        stages_between("quality", "load")
    with pytest.raises(SystemExit):
        run(EXAMPLE, "--first", "quality", "--last", "load")
    assert run(EXAMPLE, "--first", "load", "--dry-run") == 0
    assert (
        capsys.readouterr().out.split() == ["load", "analytics", "quality"]
        and not (tmp_path / "out").exists()
    )


def test_csv_to_quality_report_matches_reference_counts(spark, data, tmp_path):
    current_files = {
        file.source_path: file
        for file in read_stored_files(data)
        if file.status == "accepted"
    }
    lines = [
        (0, path, *line[1:])
        for path, file in current_files.items()
        for line in file.lines()
    ]
    table(spark, RAW_SCHEMA, lines).write.parquet(str(tmp_path / "raw_lines.parquet"))
    counts = f"count(DISTINCT stock_code), count(DISTINCT customer_id), {FAULT_COUNTS}"
    (reference,) = rows_of(
        run_sql(
            str(tmp_path),
            f"WITH {CLEANED_CTES} SELECT {counts} FROM (SELECT {AS_MONEY} FROM valid)",
        )
    )
    products, customers, row_count, _, mismatches, *warnings, status = reference

    actual = queries.csv_to_quality_report(spark, data).collect()
    expected = [
        row_count,
        row_count,
        0,
        0,
        mismatches,
        mismatches,
        0,
        products,
        0,
        0,
        0,
        0,
        *warnings,
        customers,
    ]
    assert [(row.observed_value, row.run_status) for row in actual] == [
        (value, status) for value in expected
    ]
