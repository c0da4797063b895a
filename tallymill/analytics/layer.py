"""The analytics layer: the fact table and both summaries, refreshed in one atomic commit."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame

from tallymill.analytics.fact import FACT_TABLE, LOOKUP_COLUMNS, write_fact
from tallymill.analytics.names import (
    DATABASE_KEY,
    SCHEMAS,
    get_folder_tables,
    publish_names,
)
from tallymill.analytics.summaries import (
    CUSTOMER_SUMMARY_TABLE,
    PRODUCT_SUMMARY_TABLE,
    customer_summary,
    build_product_summary,
)
from tallymill.clock import to_utc
from tallymill.functions.literals import literal
from tallymill.functions.money import NET_REVENUE, money_sum
from tallymill.operators.constraints import Constraints, ConstraintViolation
from tallymill.operators.frames import materialize, union_all
from tallymill.schemas import STAGING_COLUMNS, require_columns
from tallymill.session import run_concurrently
from tallymill.sources import catalog
from tallymill.sources.store import Draft, Snapshot, Store

log = logging.getLogger(__name__)

CONSTRAINTS = {
    FACT_TABLE: Constraints(
        "fact_sales_id",
        also_not_null=(
            "invoice_no",
            "quantity",
            "unit_price",
            "line_total",
            "is_cancellation",
        ),
    ),
    PRODUCT_SUMMARY_TABLE: Constraints("product_summary_id", keys=("stock_code",)),
    CUSTOMER_SUMMARY_TABLE: Constraints("customer_summary_id", keys=("customer_id",)),
}

# Compute statistics only for filter and join columns. Analyzing the rest would cost more than the build.
_ANALYZED = {
    FACT_TABLE: (*LOOKUP_COLUMNS, "invoice_date_date"),
    PRODUCT_SUMMARY_TABLE: ("stock_code", "net_revenue"),
    CUSTOMER_SUMMARY_TABLE: ("customer_id", "net_revenue"),
}


class AnalyticsLayer:
    """Manages the analytics tables and registers them in the session catalog under ``database``."""

    def __init__(self, store: Store, database: str | None = None):
        self.store = store
        self.database = database or catalog.default_database_name(store.root)

    def create(self) -> None:
        """Create any missing analytics tables as empty tables."""
        draft = self.store.draft()
        if not SCHEMAS.keys() <= draft.tables.keys():
            for name, schema in SCHEMAS.items():
                draft.declare(name, schema)
            draft.commit()

    def refresh(
        self, staging: DataFrame, run_time: datetime, run_key: str | None = None
    ) -> Snapshot:
        """Rebuild all three tables from staging.

        Raises ``ConstraintViolation`` if the new rows fail validation. After that or any other failure,
        readers still see the previous tables and the refresh is safe to retry.
        """
        require_columns(staging, STAGING_COLUMNS, "staging")
        self.create()
        draft = self.store.draft()
        write_fact(draft, staging, strict=True)

        fact = draft.read(FACT_TABLE)
        summary_builders = {
            PRODUCT_SUMMARY_TABLE: lambda: build_product_summary(
                fact, staging, run_time
            ),
            CUSTOMER_SUMMARY_TABLE: lambda: customer_summary(fact, run_time),
        }
        run_concurrently(
            self.store.spark,
            lambda name: draft.replace(name, summary_builders[name]()),
            summary_builders,
        )
        draft.facts[DATABASE_KEY] = self.database
        run_concurrently(
            self.store.spark, lambda step: step(draft), [self._enforce, self._analyze]
        )

        snapshot = draft.commit(run_key, refreshed_at_utc=to_utc(run_time).isoformat())
        publish_names(snapshot)
        return snapshot

    def publish_names(self) -> None:
        """Sync the catalog views with the store, e.g. after an interruption or in a new session with no metastore."""
        snapshot = self.store.current()
        snapshot.facts[DATABASE_KEY] = self.database
        publish_names(snapshot)

    def try_refresh(self, staging: DataFrame, run_time: datetime) -> DataFrame:
        """Run ``refresh``, catching and logging constraint violations. Return ``sizes`` with a ``published`` flag."""
        try:
            self.refresh(staging, run_time)
        except ConstraintViolation as violation:
            log.error("The analytics tables were left as they were: %s", violation)
            return self.sizes().selectExpr("*", "false AS published")
        return self.sizes().selectExpr("*", "true AS published")

    def sizes(self) -> DataFrame:
        """Return the row count, order line count and net revenue of each published table."""
        snapshot = self.store.current()
        summary_exprs = (
            "coalesce(sum(total_order_lines), 0)",
            money_sum("net_revenue"),
        )
        metric_exprs = {
            FACT_TABLE: ("count(*)", NET_REVENUE),
            PRODUCT_SUMMARY_TABLE: summary_exprs,
            CUSTOMER_SUMMARY_TABLE: summary_exprs,
        }
        return union_all(
            snapshot.read(name).selectExpr(
                f"'{name}' AS table_name",
                "count(*) AS row_count",
                f"{line_count_expr} AS order_lines",
                f"{revenue_expr} AS net_revenue",
            )
            for name, (line_count_expr, revenue_expr) in metric_exprs.items()
        )

    def _enforce(self, draft: Draft) -> None:
        enforce_constraints(draft, *SCHEMAS)

    def _analyze(self, draft: Draft) -> None:
        """Compute statistics on catalog tables not yet exposed to readers, and record them in the manifest."""
        spark = self.store.spark
        catalog_names = {
            name: catalog_name
            for name in SCHEMAS
            for catalog_name in get_folder_tables(draft, name)
        }

        def compute_statistics(name: str) -> list[dict]:
            return list(
                map(
                    asdict,
                    catalog.analyze_table(
                        spark, catalog_names[name], draft.tables[name], _ANALYZED[name]
                    ),
                )
            )

        catalog.create_database(spark, self.database, f"{self.store.root}/_catalog")
        draft.facts.update(
            catalog_tables=catalog_names,
            statistics=dict(
                zip(
                    catalog_names,
                    run_concurrently(spark, compute_statistics, catalog_names),
                )
            ),
        )


def build_constraint_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the number of violating rows for each constraint on the given analytics tables."""
    return union_all(
        CONSTRAINTS[name]
        .violations(df)
        .selectExpr(f"{literal(name)} AS table_name", "*")
        for name, df in tables.items()
    )


def enforce_constraints(draft: Draft, *table_names: str) -> None:
    """Read back the written tables and raise ``ConstraintViolation`` if any constraint is violated."""
    tables = {name: draft.read(name) for name in table_names}
    if not union_all(
        CONSTRAINTS[name].alarms(df) for name, df in tables.items()
    ).isEmpty():
        violations = (
            build_constraint_report(tables).filter("violating_rows > 0").collect()
        )
        raise ConstraintViolation(
            "; ".join(
                f"{table}.{column} breaks {kind} in {row_count} rows"
                for table, column, kind, row_count in violations
            )
        )


def publish_valid_tables(store: Store, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Overwrite the tables whose new rows satisfy all constraints, and leave the others unchanged.

    Returns the ``build_constraint_report`` output with a ``write_allowed`` column.
    """
    write_allowed_expr = (
        "max(violating_rows) OVER (PARTITION BY table_name) = 0 AS write_allowed"
    )
    report = materialize(
        build_constraint_report(tables).selectExpr("*", write_allowed_expr)
    )
    valid_table_names = {
        row.table_name for row in report.filter("write_allowed").collect()
    }
    if valid_table_names:
        draft = store.draft()
        run_concurrently(
            store.spark,
            lambda name: draft.replace(name, tables[name]),
            valid_table_names,
        )
        publish_names(draft.commit())
    return report
