"""Generate empty and skewed copies of a dataset. All injected data quality issues are synthetic and for testing."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallymill.schemas import LINE_COLUMNS, RAW_FIELDS

# Table name -> (columns to skew so one value covers about a third of the rows, columns to inject nulls into).
TABLES = {
    "csv_files": (("source_path",), ()),
    "raw_lines": (("source_file", "invoiceno", "stockcode", "customerid"), RAW_FIELDS),
    "run_manifests": (("body",), ("body",)),
    "trusted_lines": (
        ("invoice_no", "stock_code", "customer_id"),
        ("description", "customer_id"),
    ),
    "staging_lines": (
        (
            "batch_id",
            "invoice_no",
            "stock_code",
            "description",
            "customer_id",
            "invoice_date",
        ),
        LINE_COLUMNS[:-1],
    ),
    "stored_fact": (
        ("stock_code", "customer_id"),
        ("stock_code", "line_total", "is_cancellation"),
    ),
    "stored_products": (
        ("stock_code",),
        ("stock_code", "last_invoice_date", "net_revenue", "updated_at_utc"),
    ),
    "stored_customers": (("customer_id",), ("customer_id", "net_quantity")),
    "check_rules": ((), ()),
}


def write_empty_copy(source_dir: str, target_dir: Path) -> str:
    for name in TABLES:
        pq.write_table(
            pq.read_table(f"{source_dir}/{name}.parquet").slice(0, 0),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def write_skewed_copy(source_dir: str, target_dir: Path) -> str:
    """Copy the dataset with hot keys, a large group of duplicate rows and random nulls, in shuffled row order."""
    rng = random.Random(5)
    for name, (skewed_columns, nullable_columns) in TABLES.items():
        original = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = original.to_pylist()
        template = dict(next(row for row in rows if None not in row.values()))
        for row in rows if skewed_columns else ():
            if rng.random() < 0.1:
                row.update(
                    {
                        column: template[column]
                        for column in original.column_names[1:]
                        if column != "batch_id"
                    }
                )
                continue
            row.update(
                {
                    column: template[column]
                    for column in skewed_columns
                    if rng.random() < 1 / 3
                }
            )
            row.update(
                {column: None for column in nullable_columns if rng.random() < 0.03}
            )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, original.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)
