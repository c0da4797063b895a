"""Parse CSV file parts into numbered records with string fields."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.functions import csv
from tallymill.operators.frames import filter_without_pushdown
from tallymill.schemas import CSV_HEADER, RAW_FIELDS

HAS_EXTRA_FIELDS = "field_count > header_count"


def split_records(parts: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per data record, for files whose header has all required columns.

    The output has the ``passthrough_columns``, a 1-based ``record_no``, the ``record`` text, ``field_count``,
    ``header_count`` and the eight raw fields, each resolved by name against the file's own header.
    """
    position_columns = [f"{name}_at" for name in RAW_FIELDS]
    parts_with_positions = parts.selectExpr(
        "*",
        *(
            f"int(array_position(header, '{name}')) AS {position}"
            for name, position in zip(CSV_HEADER, position_columns)
        ),
    )
    content_expr = (
        f"if(first_record_no = 0, {csv.strip_byte_order_mark('content')}, content)"
    )
    records = filter_without_pushdown(
        parts_with_positions, f"least({', '.join(position_columns)}) > 0"
    ).selectExpr(
        *passthrough_columns,
        *position_columns,
        "first_record_no",
        "size(header) AS header_count",
        f"posexplode({csv.records(csv.decode_bytes(content_expr, 'encoding'))}) AS (index, record)",
    )
    records = records.selectExpr("*", "first_record_no + index AS record_no").filter(
        "record_no > 0"
    )
    values = (
        csv.unquote(f"get(fields, {position} - 1)") for position in position_columns
    )
    return records.selectExpr("*", f"{csv.fields('record')} AS fields").selectExpr(
        *passthrough_columns,
        "record_no",
        "record",
        "size(fields) AS field_count",
        "header_count",
        *(f"nullif({value}, '') AS {name}" for value, name in zip(values, RAW_FIELDS)),
    )


def filter_usable_records(records: DataFrame) -> DataFrame:
    """Drop records with more fields than their header. Short records are kept, with nulls for missing fields."""
    return filter_without_pushdown(records, f"NOT {HAS_EXTRA_FIELDS}").drop(
        "record", "field_count", "header_count"
    )


def find_malformed_records(records: DataFrame) -> DataFrame:
    """Return records with too many or too few fields, with the reason in ``problem``."""
    return filter_without_pushdown(
        records.drop(*RAW_FIELDS), "field_count != header_count"
    ).selectExpr(
        "*", f"if({HAS_EXTRA_FIELDS}, 'too_many_fields', 'too_few_fields') AS problem"
    )
