"""Expose the analytics tables as session catalog views that switch versions atomically.

Each table has a view with a fixed definition that selects its rows and columns from a shared view,
``published``, which unions the data directories of a single store version. Altering that view is one
catalog operation, so readers never see a mix of old and new tables. The optimizer prunes unused union
branches, and filters are still pushed down to the file scans.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import replace

from tallymill.analytics.fact import FACT_TABLE
from tallymill.analytics.summaries import CUSTOMER_SUMMARY_TABLE, PRODUCT_SUMMARY_TABLE
from tallymill.schemas import (
    CUSTOMER_SUMMARY_SCHEMA,
    FACT_SCHEMA,
    PRODUCT_SUMMARY_SCHEMA,
)
from tallymill.sources import catalog
from tallymill.sources.store import Snapshot, Table

SCHEMAS = {
    FACT_TABLE: FACT_SCHEMA,
    PRODUCT_SUMMARY_TABLE: PRODUCT_SUMMARY_SCHEMA,
    CUSTOMER_SUMMARY_TABLE: CUSTOMER_SUMMARY_SCHEMA,
}

# Manifest key for the catalog database in which a store's tables are registered.
DATABASE_KEY = "catalog_database"

_COLUMN_TYPES = {
    name: dict(map(str.split, re.split(r",\s", schema)))
    for name, schema in SCHEMAS.items()
}
_FOLDER_TABLE_PATTERN = re.compile(rf"(?:{'|'.join(SCHEMAS)})_at_[0-9a-f]{{16}}")


def get_folder_tables(snapshot: Snapshot, table_name: str) -> dict[str, Table]:
    """Return one ``Table`` per folder of a stored table, keyed by a catalog name derived from the folder path."""
    table = snapshot.tables[table_name]
    database = snapshot.facts[DATABASE_KEY]
    folders_by_hash = {
        hashlib.sha256(folder.encode()).hexdigest()[:16]: folder
        for folder in table.folders
    }
    return {
        f"{database}.{table_name}_at_{path_hash}": replace(table, folders=[folder])
        for path_hash, folder in folders_by_hash.items()
    }


def publish_names(snapshot: Snapshot) -> None:
    """Point the catalog views at ``snapshot``, if it has a catalog database. Safe to retry after any interruption."""
    if DATABASE_KEY not in snapshot.facts:
        return
    spark = snapshot.store.spark
    database = snapshot.facts[DATABASE_KEY]
    catalog.create_database(spark, database, f"{snapshot.store.root}/_catalog")
    union_branches = []
    for name in SCHEMAS:
        for catalog_name, table in get_folder_tables(snapshot, name).items():
            catalog.register_table(spark, catalog_name, table)
            union_branches.append(
                f"SELECT {_null_padded_columns_sql(name)} FROM {catalog_name}"
            )

    published_view = f"{database}.published"
    query = (
        " UNION ALL ".join(union_branches)
        or f"SELECT {_null_padded_columns_sql('')} WHERE false"
    )
    previous_query = catalog.replace_view(spark, published_view, query)
    for name in SCHEMAS:
        select_list = ", ".join(
            f"{name}__{column} AS {column}" for column in _COLUMN_TYPES[name]
        )
        catalog.replace_view(
            spark,
            f"{database}.{name}",
            f"SELECT {select_list} FROM {published_view} WHERE table_name = '{name}'",
        )

    # Keep the previous version registered for queries that are still being planned. No files are deleted.
    for name in filter(
        _FOLDER_TABLE_PATTERN.fullmatch, catalog.table_names(spark, database)
    ):
        if previous_query != query and name not in previous_query + query:
            spark.sql(f"DROP TABLE {database}.{name}")


def _null_padded_columns_sql(source_table: str) -> str:
    """Build a SELECT list with the columns of all three tables, using nulls for those not in ``source_table``."""
    column_exprs = (
        f"{column if name == source_table else f'CAST(NULL AS {data_type})'} AS {name}__{column}"
        for name, column_types in _COLUMN_TYPES.items()
        for column, data_type in column_types.items()
    )
    return ", ".join([f"'{source_table}' AS table_name", *column_exprs])
