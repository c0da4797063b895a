"""Data quality check results, their overall status and the JSON report."""

from __future__ import annotations

import json
import math
import operator
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallymill.clock import to_utc
from tallymill.operators.frames import create_local_df
from tallymill.sources.files import FileSystemClient

CRITICAL = "critical"
WARNING = "warning"

COMPARISONS = {
    ">": operator.gt,
    ">=": operator.ge,
    "<": operator.lt,
    "<=": operator.le,
    "==": operator.eq,
    "!=": operator.ne,
}

_VERDICT_SCHEMA = """
    generated_at_utc timestamp, status string,
    summary struct<total_checks bigint, passed_checks bigint, failed_checks bigint,
                   critical_failed bigint, warning_failed bigint>"""

_RESULT_SCHEMA = """
    id bigint, name string, severity string, observed_number double, observed_text string,
    status string, error string"""

_DECIMAL_NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")

ObservedValue = int | float | str | None


class QualityGateClosed(RuntimeError):
    """Raised when a critical check fails."""


def normalize(value: object) -> ObservedValue:
    """Convert a query result to a number if it is numeric or a numeric string, else to text. Preserve None."""
    if isinstance(value, str) and _DECIMAL_NUMBER.fullmatch(value.strip()):
        value = float(value)
    if isinstance(value, (int, float, Decimal)):
        return (
            int(value) if math.isfinite(value) and value == int(value) else float(value)
        )
    return None if value is None else str(value)


@dataclass(frozen=True)
class Rule:
    """The comparison that an observed value must pass."""

    operator: str | None
    value: float | None

    def holds_for(self, observed: ObservedValue) -> bool:
        """Return whether ``observed`` satisfies the rule.

        A null observed value or unknown operator always fails. If the observed value is text or the
        rule has no value, only ``!=`` passes.
        """
        if observed is None or self.operator not in COMPARISONS:
            return False
        if isinstance(observed, str) or self.value is None:
            return self.operator == "!="
        return COMPARISONS[self.operator](observed, self.value)


@dataclass(frozen=True)
class Check:
    """A data quality check with its rule and severity. ``id`` sets its order in the report."""

    id: int
    name: str
    severity: str
    description: str | None
    rule: Rule


@dataclass(frozen=True)
class Result:
    """A check's observed value, or the ``error`` that prevented its evaluation."""

    check: Check
    observed: ObservedValue = None
    error: str | None = None

    @property
    def passed(self) -> bool:
        return self.check.rule.holds_for(self.observed)

    @property
    def status(self) -> str:
        return "pass" if self.passed else "fail"

    def as_json(self) -> dict:
        check = self.check
        return {
            "id": check.id,
            "name": check.name,
            "severity": check.severity,
            "description": check.description,
            "status": self.status,
            "observed_value": _to_json_value(self.observed),
            "expected_rule": {
                "operator": check.rule.operator,
                "value": _to_json_value(check.rule.value),
            },
            "error": self.error,
        }

    def as_row(self) -> tuple:
        number, text = (
            (None, self.observed)
            if isinstance(self.observed, str)
            else (self.observed, None)
        )
        number = None if number is None else float(number)
        return (
            self.check.id,
            self.check.name,
            self.check.severity,
            number,
            text,
            self.status,
            self.error,
        )


@dataclass(frozen=True)
class Report:
    generated_at: datetime
    results: Sequence[Result]

    def failed(self, severity: str | None = None) -> list[str]:
        """Return the names of failed checks, optionally filtered by severity."""
        failures = (result.check for result in self.results if not result.passed)
        return [check.name for check in failures if severity in (None, check.severity)]

    @property
    def status(self) -> str:
        return (
            "FAIL"
            if self.failed(CRITICAL)
            else "WARN" if self.failed(WARNING) else "PASS"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the report to ``path`` as JSON, overwriting any existing file."""
        document = {
            "generated_at_utc": to_utc(self.generated_at).isoformat(),
            "status": self.status,
            "summary": {
                "total_checks": len(self.results),
                "passed_checks": len(self.results) - len(self.failed()),
                "failed_checks": len(self.failed()),
                **{
                    f"{severity}_failed": len(self.failed(severity))
                    for severity in (CRITICAL, WARNING)
                },
            },
            "checks": [result.as_json() for result in self.results],
        }
        FileSystemClient(spark, path).replace(path, json.dumps(document, indent=2))

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per check, with its observed value in ``observed_number`` or ``observed_text``."""
        return create_local_df(
            spark, [result.as_row() for result in self.results], _RESULT_SCHEMA
        )

    def gate(self) -> None:
        """Raise ``QualityGateClosed`` if any critical check failed. Warnings do not raise."""
        if self.status == "FAIL":
            raise QualityGateClosed(
                f"Critical checks failed: {', '.join(self.failed(CRITICAL))}"
            )


def read_verdict(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved report's timestamp, status and check counts, and derive the exit code."""
    report_df = spark.read.json(path, _VERDICT_SCHEMA, multiLine=True, mode="FAILFAST")
    return report_df.selectExpr(
        "generated_at_utc", "status", "summary.*", "int(status = 'FAIL') AS exit_code"
    )


def _to_json_value(value: ObservedValue) -> ObservedValue:
    """Convert NaN and infinity to strings, since JSON cannot represent them as numbers."""
    return (
        str(value) if isinstance(value, float) and not math.isfinite(value) else value
    )
