"""Tokenization of product descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.functions.literals import literal
from tallymill.operators.frames import aggregate

_WORD_PATTERN = literal(r"[\p{L}\p{M}]{2,}+")


def tokenize_descriptions(lines: DataFrame) -> DataFrame:
    """Return each product's most common ``description`` among its priced lines, and its distinct ``words``.

    Using the most common description excludes gift notes and stock remarks entered in the same field.
    """
    valid_lines = lines.filter(
        "stock_code IS NOT NULL AND description IS NOT NULL AND unit_price > 0"
    )
    counts = aggregate(valid_lines, ["stock_code", "description"], "count(*) AS lines")
    most_common = aggregate(
        counts,
        ["stock_code"],
        "min_by(description, struct(-lines, description)) AS description",
    )
    return most_common.selectExpr(
        "*",
        f"array_distinct(regexp_extract_all(lower(description), {_WORD_PATTERN}, 0)) AS words",
    )
