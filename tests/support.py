"""Helpers shared by the tests."""

from __future__ import annotations

import io
import math
import os
import re
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.schemas import RAW_SCHEMA, STAGING_SCHEMA, TRUSTED_SCHEMA

RUN_TIME = datetime(2025, 3, 1, tzinfo=UTC)

# Force the plans used for large inputs: disable automatic broadcast joins and AQE partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}', hive_partitioning = false)"
            )
        return connection.sql(query).to_arrow_table()


def rows_of(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples. Float columns come last in the sort key, since they may differ slightly."""
    table = _to_arrow(table)
    sort_order = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema[index].type),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [(row[index] is not None, row[index]) for index in sort_order],
    )


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, query: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the DuckDB query result."""
    actual = _to_arrow(result)
    expected = run_sql(data_dir, query)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(rows_of(actual), rows_of(expected)):
        assert row == expected_row or all(map(_values_match, row, expected_row)), (
            row,
            expected_row,
        )


def table(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts using a DDL schema."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def raw_lines(spark, *lines: dict) -> DataFrame:
    """Create raw lines from valid defaults, with one dict of field overrides per row."""
    defaults = {
        "source_file": "a.csv",
        "invoiceno": "1",
        "stockcode": "A",
        "description": "Mug",
        "quantity": "1",
        "invoicedate": "1/2/2024 9:00",
        "unitprice": "2.50",
        "customerid": "7",
        "country": "France",
    }
    return table(
        spark,
        RAW_SCHEMA,
        [{"line_seq": seq, **defaults, **line} for seq, line in enumerate(lines, 1)],
    )


def trusted_lines(spark, *lines: dict) -> DataFrame:
    """Create trusted lines from defaults, with one dict of field overrides per row."""
    return table(
        spark,
        TRUSTED_SCHEMA,
        [{"line_seq": seq, **_make_line(line)} for seq, line in enumerate(lines, 1)],
    )


def staging_lines(spark, *lines: dict) -> DataFrame:
    """Create staging lines, in a single batch by default, with one dict of field overrides per row."""
    rows = [
        {"stg_id": n, "batch_id": "1", "loaded_at_utc": RUN_TIME, **_make_line(line)}
        for n, line in enumerate(lines, 1)
    ]
    for row in rows:
        for name in ("unit_price", "line_total"):
            row[name] = None if row[name] is None else Decimal(f"{row[name]:.2f}")
    return table(spark, STAGING_SCHEMA, rows)


@contextmanager
def settings(spark, changes: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle exchange in the physical plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return [
        set(re.findall(r"(\w+)#", line))
        for line in re.findall(r"\) Exchange\nInput (.*)", plan.getvalue())
    ]


def _to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _make_line(overrides: dict) -> dict:
    line = {
        "invoice_no": "1",
        "stock_code": "A",
        "description": "Mug",
        "quantity": 1,
        "invoice_date": datetime(2024, 2, 1, 9),
        "unit_price": 2.5,
        "customer_id": 7,
        "country": "France",
        "is_cancellation": False,
        **overrides,
    }
    return {"line_total": (line["quantity"] or 0) * (line["unit_price"] or 0.0), **line}


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "instant" if getattr(field.type, "tz", None) else str(field.type))
        for field in table.schema
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
