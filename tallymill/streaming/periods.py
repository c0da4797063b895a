"""Time-based partitioning, so that micro-batch cost scales with the new data rather than the table's history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.functions.literals import literals

# Partitioning arguments for ``Draft.append`` and ``Draft.upsert``.
BY_PERIOD = {"partition_by": ["_period"]}


def partition_by_period(df: DataFrame, period_expr: str) -> DataFrame:
    """Add ``_period`` and rebalance on it to avoid small files and split skewed periods across tasks."""
    return df.selectExpr("*", f"bigint({period_expr}) AS _period").hint(
        "rebalance", "_period"
    )


def period_predicate(df: DataFrame, start_expr: str, end_expr: str) -> str:
    """Build a partition filter for ``Snapshot.read`` covering each row's inclusive period range."""
    # Safe to collect: the number of distinct ranges is bounded by the time span, not the row count.
    period_ranges = df.selectExpr(start_expr, end_expr).distinct().collect()
    periods = {
        period for start, end in period_ranges for period in range(start, end + 1)
    }
    return f"_period IN ({literals(sorted(periods) or [None])})"
