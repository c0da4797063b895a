"""Register Parquet datasets as session catalog tables and compute statistics for the optimizer."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tallymill.functions.literals import literal
from tallymill.sources.store import Table


@dataclass(frozen=True)
class ColumnStatistics:
    column_name: str
    row_count: int
    null_count: int
    distinct_estimate: int


def default_database_name(location: str) -> str:
    """Derive a default database name from a hash of ``location``."""
    return f"tallymill_{hashlib.sha256(location.encode()).hexdigest()[:12]}"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {literal(location)}")


def table_names(spark: SparkSession, database: str) -> set[str]:
    """Return the names of the non-temporary tables and views in a database."""
    return {
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN {database}").collect()
        if not row.isTemporary
    }


def register_table(spark: SparkSession, name: str, table: Table) -> None:
    """Register a single-directory table as the external table ``name``, unless already registered."""
    (location,) = table.folders
    # Statistics are computed last, so their presence means registration completed.
    if spark.catalog.tableExists(name) and _metadata(spark, name).stats().isDefined():
        return
    partition_clause = (
        f"PARTITIONED BY ({', '.join(table.partition_by)})"
        if table.partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({table.schema}) USING {table.format} {partition_clause}"
        f" LOCATION {literal(location)}"
    )
    if table.partition_by:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def replace_view(spark: SparkSession, view: str, query: str) -> str:
    """Atomically create or redefine ``view``. Return its previous query, or an empty string if it is new."""
    previous_query = (
        _metadata(spark, view).viewText().get()
        if spark.catalog.tableExists(view)
        else ""
    )
    if previous_query != query:
        # CREATE OR REPLACE drops the view first, so a concurrent reader could find it missing.
        spark.sql(f"{'ALTER' if previous_query else 'CREATE'} VIEW {view} AS {query}")
    return previous_query


def analyze_table(
    spark: SparkSession, name: str, table: Table, columns: Sequence[str] = ()
) -> list[ColumnStatistics]:
    """Register the table, then compute, store and return statistics for ``columns`` (default: all)."""
    register_table(spark, name, table)
    columns_clause = f"COLUMNS {', '.join(columns)}" if columns else "ALL COLUMNS"
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR {columns_clause}")
    return read_column_statistics(spark, name, columns)


def read_column_statistics(
    spark: SparkSession, name: str, columns: Sequence[str] = ()
) -> list[ColumnStatistics]:
    """Read the statistics ``analyze_table`` stored for ``columns`` (default: all) without scanning the data."""
    table_stats = _metadata(spark, name).stats().get()
    row_count = _option_to_int(table_stats.rowCount())
    stats_by_column = table_stats.colStats()
    selected_stats = {
        column: stats_by_column.apply(column)
        for column in columns or spark.table(name).columns
    }
    return [
        ColumnStatistics(
            column,
            row_count,
            _option_to_int(stats.nullCount()),
            _option_to_int(stats.distinctCount()),
        )
        for column, stats in selected_stats.items()
    ]


def _metadata(spark: SparkSession, name: str):
    state = spark._jsparkSession.sessionState()
    return state.catalog().getTableMetadata(
        state.sqlParser().parseTableIdentifier(name)
    )


def _option_to_int(scala_option) -> int:
    return int(str(scala_option.get()))
