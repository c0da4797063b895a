"""Run timestamp helpers. Jobs take the time as an argument so that runs are reproducible."""

from __future__ import annotations

from datetime import UTC, date, datetime

# Fixed run timestamp used by the built-in queries.
REPORTING_TIME = datetime(2025, 3, 1, tzinfo=UTC)

# As-of date for customer scoring in those queries: the first day after the last full year.
SCORING_DAY = date(2025, 1, 1)


def to_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to UTC. A naive datetime is assumed to be in UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def batch_id_at(moment: datetime) -> str:
    """Return the batch ID for a load at ``moment``: a 20-digit UTC timestamp with microsecond precision."""
    return to_utc(moment).strftime("%Y%m%d%H%M%S%f")
