"""Mixed-format invoice timestamp parsing and calendar helpers, all independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass

from tallymill.functions.literals import literal

_DAY = "(0?[1-9]|[12][0-9]|3[01])"
_MONTH = "(0?[1-9]|1[0-2])"
_YEAR = "((?!0000)[0-9]{4})"
_SHORT_YEAR = "([0-9]{2})"
_MINUTES = ":[0-5][0-9](?::[0-5][0-9])?"
_TIME = f"( (?:[01]?[0-9]|2[0-3]){_MINUTES})?"
_ZONE = "(?:Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00))"
_ISO = (
    f"{_YEAR}(-[0-9]{{2}}-[0-9]{{2}})(?:([ T](?:[01][0-9]|2[0-3]){_MINUTES}){_ZONE}?)?"
)


@dataclass(frozen=True)
class DateFormat:
    """A supported timestamp format.

    Each entry in ``spellings`` is a full-match regex and a replacement that produces year-month-day
    order. If ``zoned``, the text may end in an offset such as ``+02:00`` and is then converted to UTC.
    """

    name: str
    spellings: tuple[tuple[str, str], ...]
    zoned: bool = False

    def parse(self, text: str) -> str:
        """Parse already trimmed ``text`` as ``timestamp_ntz``; null if the format differs or the date is invalid."""
        branches = []
        for pattern, replacement in self.spellings:
            anchored_pattern = literal(rf"\A{pattern}\z")
            normalized = (
                f"regexp_replace({text}, {anchored_pattern}, {literal(replacement)})"
            )
            timestamp = f"try_cast({normalized} AS timestamp_ntz)"
            branches.append(
                f"WHEN {text} RLIKE {anchored_pattern} THEN {_apply_utc_offset(timestamp, text) if self.zoned else timestamp}"
            )
        return f"CASE {' '.join(branches)} END"


DAY_FIRST = DateFormat(
    "day_first",
    (
        (f"{_DAY}/{_MONTH}/{_YEAR}{_TIME}", "$3-$2-$1$4"),
        (f"{_DAY}/{_MONTH}/{_SHORT_YEAR}{_TIME}", "20$3-$2-$1$4"),
    ),
)
MONTH_FIRST = DateFormat(
    "month_first",
    (
        (f"{_MONTH}/{_DAY}/{_YEAR}{_TIME}", "$3-$1-$2$4"),
        (f"{_MONTH}/{_DAY}/{_SHORT_YEAR}{_TIME}", "20$3-$1-$2$4"),
    ),
)
ISO = DateFormat("iso", ((_ISO, "$1$2$3"),), zoned=True)

# In order of precedence: 12/1/2024 is 12 January, while 12/13/2024 can only be 13 December.
DEFAULT_DATE_FORMATS = (DAY_FIRST, MONTH_FIRST, ISO)
DATE_ORDERS = {
    "day-first": DEFAULT_DATE_FORMATS,
    "month-first": (MONTH_FIRST, DAY_FIRST, ISO),
}


def _apply_utc_offset(timestamp: str, text: str) -> str:
    """Subtract any trailing UTC offset in ``text`` from ``timestamp``; null if the year falls outside 1-9999."""
    offset_pattern = literal(r"\A[+-][0-9]{2}:")
    offset = f"right({text}, 6)"
    shifted = f"{timestamp} - cast({offset} AS INTERVAL HOUR TO MINUTE)"
    # The lambda also makes Spark compile the projection as several small methods. Whole-stage codegen would
    # fuse it with the scan into one method too large for the JIT compiler, which runs twice as long.
    range_checked = (
        f"get(filter(array({shifted}), time -> year(time) BETWEEN 1 AND 9999), 0)"
    )
    return f"if({offset} RLIKE {offset_pattern}, {range_checked}, {timestamp})"


def utc_time(timestamp: str) -> str:
    """Convert a ``timestamp_ltz`` to a ``timestamp_ntz`` in UTC."""
    return f"(TIMESTAMP_NTZ '1970-01-01' + unix_micros({timestamp}) * INTERVAL '0.000001' SECOND)"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a ``timestamp_ltz``."""
    return f"date({utc_time(timestamp)})"


def month_start(timestamp: str) -> str:
    """Truncate a date or ``timestamp_ntz`` to the first day of its month."""
    return f"trunc(date({timestamp}), 'MM')"


def calendar_months_between(start_date: str, end_date: str) -> str:
    """Count the calendar months between two dates, ignoring the day of the month."""
    return f"((year({end_date}) - year({start_date})) * 12 + month({end_date}) - month({start_date}))"


def period_number(timestamp: str, interval: str) -> str:
    """Return the index of the tumbling window of length ``interval`` that contains a ``timestamp_ntz``."""
    return f"(({timestamp} - TIMESTAMP_NTZ '0001-01-01') div {interval})"
