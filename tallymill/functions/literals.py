"""Format Python values as Spark SQL literals."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import date, datetime


def literal(value: str | int | float | date | datetime | None) -> str:
    """Format ``value`` as a SQL literal. Aware datetimes become ``TIMESTAMP_LTZ``, naive ones ``TIMESTAMP_NTZ``."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # The dollar sign is escaped because Spark substitutes ${...} even inside quotes.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, datetime):
        return f"{'TIMESTAMP_LTZ' if value.tzinfo else 'TIMESTAMP_NTZ'} '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    return f"{int(value)}L"


def literals(values: Iterable[str | int | float | date | datetime | None]) -> str:
    """Format ``values`` as comma-separated literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))
