"""Predefined analytics jobs over a data directory's ``staging_lines`` and its three ``stored_`` tables."""

from __future__ import annotations

import logging
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from tallymill.analytics import incremental
from tallymill.analytics.aliases import find_alias_groups
from tallymill.analytics.fact import (
    FACT_TABLE,
    MONTH_PARTITION_COLUMNS,
    compute_lookup_totals,
    get_latest_lookup_values,
    write_fact,
)
from tallymill.analytics.history import (
    DESCRIPTION_HISTORY_TABLE,
    build_description_history,
)
from tallymill.analytics.layer import (
    AnalyticsLayer,
    enforce_constraints,
    publish_valid_tables,
)
from tallymill.analytics.star import build_star_schema
from tallymill.analytics.summaries import (
    CUSTOMER_SUMMARY_TABLE,
    PRODUCT_SUMMARY_TABLE,
    customer_summary,
    build_product_summary,
)
from tallymill.clock import REPORTING_TIME
from tallymill.functions.money import GROSS_REVENUE
from tallymill.lines import fact_lines
from tallymill.operators.constraints import ConstraintViolation
from tallymill.operators.frames import aggregate, create_local_df
from tallymill.session import run_concurrently
from tallymill.sources import catalog
from tallymill.sources.store import Store
from tallymill.sources.tables import read_staging, read_table, create_store_from_inputs

log = logging.getLogger(__name__)

# Maps each analytics table to the input table that holds an earlier copy of it.
STORED_TABLE_NAMES = {
    FACT_TABLE: "stored_fact",
    PRODUCT_SUMMARY_TABLE: "stored_products",
    CUSTOMER_SUMMARY_TABLE: "stored_customers",
}


def build_analytics_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the fact table and both summaries, and return the published table sizes."""
    layer = AnalyticsLayer(Store.scratch(spark, "analytics"))
    return layer.try_refresh(read_staging(spark, data_dir), REPORTING_TIME)


def fact_sales_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table from staging and return it, publishing only if it satisfies its constraints."""
    draft = Store.scratch(spark, "analytics").draft()
    write_fact(draft, read_staging(spark, data_dir))
    try:
        enforce_constraints(draft, FACT_TABLE)
    except ConstraintViolation as violation:
        log.error("The fact was not published: %s", violation)
        return draft.read(FACT_TABLE)
    return draft.commit().read(FACT_TABLE)


def product_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each product's latest description, activity dates, counts and revenue."""
    staging = read_staging(spark, data_dir)
    summary = build_product_summary(fact_lines(staging), staging, REPORTING_TIME)
    return Store.scratch(spark, "analytics").publish(PRODUCT_SUMMARY_TABLE, summary)


def customer_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each known customer's first and last order dates, counts and net revenue."""
    summary = customer_summary(
        fact_lines(read_staging(spark, data_dir)), REPORTING_TIME
    )
    return Store.scratch(spark, "analytics").publish(CUSTOMER_SUMMARY_TABLE, summary)


def fact_lookup_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, then look up its latest line's invoice, product, customer, country, day and month."""
    staging = read_staging(spark, data_dir)
    return compute_lookup_totals(
        _create_fact_store(spark, staging).read(FACT_TABLE),
        get_latest_lookup_values(staging),
    )


def fact_month_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the trusted lines to the fact table and return monthly totals, flagging the affected partitions."""
    store = _create_fact_store(spark, read_staging(spark, data_dir))
    last_id = store.current().facts["last_fact_id"]
    incremental.add_batch_to_fact(
        store, read_table(spark, data_dir, "trusted_lines"), REPORTING_TIME
    )
    monthly_totals = aggregate(
        store.read(FACT_TABLE),
        MONTH_PARTITION_COLUMNS,
        "count(*) AS line_count",
        f"count_if(fact_sales_id > {last_id}) AS added_lines",
        f"{GROSS_REVENUE} AS gross_revenue",
    )
    return monthly_totals.selectExpr("*", "added_lines > 0 AS touched")


def analytics_table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and analyze the stored tables in the catalog, and return their column statistics."""
    snapshot = create_store_from_inputs(spark, data_dir, **STORED_TABLE_NAMES).current()
    database = catalog.default_database_name(snapshot.store.root)
    catalog.create_database(spark, database, f"{snapshot.store.root}/_catalog")

    def refresh_statistics(name: str) -> list[tuple]:
        column_stats = catalog.analyze_table(
            spark, f"{database}.{STORED_TABLE_NAMES[name]}", snapshot.tables[name]
        )
        return [(STORED_TABLE_NAMES[name], *astuple(stats)) for stats in column_stats]

    rows = [
        row
        for table_stats in run_concurrently(
            spark, refresh_statistics, STORED_TABLE_NAMES
        )
        for row in table_stats
    ]
    schema = "table_name string, column_name string, row_count bigint, null_count bigint, distinct_estimate bigint"
    return create_local_df(spark, rows, schema)


def table_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored tables against their constraints, and publish only those that pass."""
    tables = {
        name: read_table(spark, data_dir, source)
        for name, source in STORED_TABLE_NAMES.items()
    }
    return publish_valid_tables(Store.scratch(spark, "analytics"), tables).replace(
        STORED_TABLE_NAMES, subset="table_name"
    )


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table and four dimensions, and return each dimension member's key, line count and revenue."""
    return build_star_schema(
        read_staging(spark, data_dir), Store.scratch(spark, "star")
    )


def product_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staging into the stored product summary of a closed period and return the result."""
    store = create_store_from_inputs(
        spark,
        data_dir,
        **{PRODUCT_SUMMARY_TABLE: STORED_TABLE_NAMES[PRODUCT_SUMMARY_TABLE]},
    )
    merged = incremental.merge_product_summary(
        store, read_staging(spark, data_dir), REPORTING_TIME
    )
    return merged.drop("product_summary_id")


def customer_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer totals from staging, upsert the trusted lines as one batch and return the result."""
    totals = incremental.CustomerTotals(Store.scratch(spark, "customers"))
    totals.rebuild(read_staging(spark, data_dir))
    return totals.merge(read_table(spark, data_dir, "trusted_lines"), REPORTING_TIME)


def product_description_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each product's description history with validity periods."""
    history = build_description_history(read_staging(spark, data_dir))
    return Store.scratch(spark, "history").publish(DESCRIPTION_HISTORY_TABLE, history)


def product_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes that are linked by shared descriptions, directly or transitively."""
    return find_alias_groups(read_staging(spark, data_dir))


def _create_fact_store(spark: SparkSession, staging: DataFrame) -> Store:
    draft = Store.scratch(spark, "analytics").draft()
    write_fact(draft, staging)
    return draft.commit().store
