"""Input tables for the built-in queries, stored as one ``<name>.parquet`` per table in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.frames import ensure_parallelism
from tallymill.sources.store import Store


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staging_lines")


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines with enough partitions to use all cores during cleaning."""
    return ensure_parallelism(read_table(spark, data_dir, "raw_lines"), "line_seq")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str,
    batch_bytes: int = 64 * 2**30,
) -> DataFrame:
    """Read a table as a file stream, in micro-batches of about ``batch_bytes``."""
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    glob_pattern = table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(glob_pattern)
    )


def create_store_from_inputs(
    spark: SparkSession, data_dir: str, **tables: str
) -> Store:
    """Create a store initialized from the named input tables, without copying or modifying them."""
    store = Store.scratch(spark, "-".join(tables))
    draft = store.draft()
    for name, source in tables.items():
        draft.adopt(name, table_path(data_dir, source))
    draft.commit()
    return store
