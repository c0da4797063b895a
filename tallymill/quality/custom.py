"""User-defined quality checks, each declared as a SQL query and a threshold."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallymill.quality.report import (
    Check,
    ObservedValue,
    Report,
    Result,
    Rule,
    normalize,
)
from tallymill.session import run_concurrently


@dataclass(frozen=True)
class QueryCheck(Check):
    """A check on the first column of the first row returned by ``query``."""

    query: str | None


def load_checks(rules_df: DataFrame) -> list[QueryCheck]:
    """Load checks from a rules table. Collecting is safe: each row is hand-written config that becomes a job."""
    checks = []
    for row in sorted(rules_df.collect(), key=lambda row: row.rule_id):
        rule = Rule(row.rule_operator, row.rule_value)
        checks.append(
            QueryCheck(
                row.rule_id,
                row.check_name,
                row.severity,
                row.description,
                rule,
                row.sql_text,
            )
        )
    return checks


def run_query_checks(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    checks: Sequence[QueryCheck],
    run_time: datetime,
) -> Report:
    """Run the checks against ``tables``, which queries reference by name. Errors are isolated per check.

    Identical queries run only once. Table names are bound as CTEs, so they are scoped to these queries
    and do not shadow session views elsewhere.
    """
    views = {name: f"{name}_{uuid.uuid4().hex}" for name in tables}
    ctes = ", ".join(f"{name} AS (TABLE {view})" for name, view in views.items())

    def run_query(query: str | None) -> tuple[ObservedValue, str | None]:
        try:
            return normalize(_query_scalar(spark, ctes, query)), None
        except Exception as error:
            return None, str(error) or type(error).__name__

    queries = list(dict.fromkeys(check.query for check in checks))
    try:
        for name, view in views.items():
            tables[name].createTempView(view)
        results_by_query = dict(
            zip(queries, run_concurrently(spark, run_query, queries))
        )
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)
    return Report(
        run_time, [Result(check, *results_by_query[check.query]) for check in checks]
    )


def _query_scalar(spark: SparkSession, ctes: str, query: str | None) -> object:
    """Return the first value of ``query``, run as a subquery so that Spark's parser rejects write statements."""
    query = (query or "").strip().rstrip("; \t\r\n")
    if not query:
        raise ValueError("The check has no query.")
    # Parse the query on its own first to reject SQL injection that closes the enclosing parenthesis.
    spark._jsparkSession.sessionState().sqlParser().parsePlan(query)
    row = spark.sql(f"WITH {ctes} SELECT * FROM (\n{query}\n)").first()
    return None if row is None else row[0]
