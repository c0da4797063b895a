"""Star schema: product, customer, country and date dimensions, and a fact table that references them by key."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.analytics.summaries import get_latest_descriptions
from tallymill.functions.money import GROSS_REVENUE
from tallymill.lines import fact_lines
from tallymill.operators.constraints import ConstraintViolation
from tallymill.operators.frames import (
    MaterializedFrame,
    aggregate,
    materialize,
    measure,
    union_all,
)
from tallymill.operators.joins import join_lookups
from tallymill.operators.ordering import with_running_aggregates, total
from tallymill.session import run_concurrently
from tallymill.sources.store import Snapshot, Store

STAR_FACT = "fact_sales_star"

# Maps each dimension to its natural key.
DIMENSIONS = {
    "product": "stock_code",
    "customer": "customer_id",
    "country": "country",
    "date": "calendar_date",
}

_DAY = "date(invoice_date) AS calendar_date"

# Date keys use yyyyMMdd, so they can be derived for the fact table without a join.
_DATE_KEY = "year(calendar_date) * 10000L + month(calendar_date) * 100 + day(calendar_date) AS date_key"
_DATE_PARTS = ("year", "quarter", "month", "day", "weekday")
_MEASURES = (
    "invoice_no",
    "invoice_date",
    "quantity",
    "unit_price",
    "line_total",
    "is_cancellation",
    "batch_id",
)


def build_star_schema(staging: DataFrame, store: Store) -> DataFrame:
    """Publish the five tables atomically and return the totals from ``compute_member_totals``.

    A line without a product, customer or country gets a null foreign key. Nothing is published unless every
    non-null foreign key in the written fact table matches exactly one dimension row.
    """
    lines = fact_lines(staging).selectExpr("*", _DAY)
    draft = store.draft()

    def write_dimension(name: str) -> MaterializedFrame:
        draft.replace(f"dim_{name}", _members(name, lines, staging))
        return measure(
            draft.read(f"dim_{name}").select(f"{name}_key", DIMENSIONS[name])
        )

    dimension_keys = dict(
        zip(DIMENSIONS, run_concurrently(store.spark, write_dimension, DIMENSIONS))
    )
    lookups = {
        DIMENSIONS[name]: dimension_keys[name]
        for name in ("country", "product", "customer")
    }
    fact = join_lookups(lines.drop("calendar_date"), lookups, "stg_id").selectExpr(
        "*", _DAY, _DATE_KEY
    )
    draft.replace(
        STAR_FACT, fact.select(*(f"{name}_key" for name in DIMENSIONS), *_MEASURES)
    )

    totals = materialize(compute_member_totals(draft))
    violation = totals.filter("members != 1").first()
    if violation:
        raise ConstraintViolation(
            f"{violation.dimension} key {violation.surrogate_key} has {violation.members} members"
        )
    draft.commit()
    return totals.drop("members")


def compute_member_totals(snapshot: Snapshot) -> DataFrame:
    """Return the line count, revenue and number of matching dimension rows (``members``) per foreign key value."""
    stack_args = ", ".join(f"'{name}', {name}_key" for name in DIMENSIONS)
    unpivoted_keys = snapshot.read(STAR_FACT).selectExpr(
        f"stack({len(DIMENSIONS)}, {stack_args}) AS (dimension, surrogate_key)",
        "line_total",
    )
    join_keys = ["dimension", "surrogate_key"]
    fact_totals = aggregate(
        unpivoted_keys.filter("surrogate_key IS NOT NULL"),
        join_keys,
        "count(*) AS line_count",
        f"{GROSS_REVENUE} AS gross_revenue",
    )
    members = union_all(
        snapshot.read(f"dim_{name}").selectExpr(
            f"'{name}' AS dimension",
            f"{name}_key AS surrogate_key",
            f"string({column}) AS natural_key",
        )
        for name, column in DIMENSIONS.items()
    )
    members = aggregate(
        members, join_keys, "min(natural_key) AS natural_key", "count(*) AS members"
    )
    return fact_totals.join(members, join_keys, "left").selectExpr(
        "dimension",
        "natural_key",
        "surrogate_key",
        "line_count",
        "gross_revenue",
        "coalesce(members, 0) AS members",
    )


def _members(name: str, lines: DataFrame, staging: DataFrame) -> DataFrame:
    natural_key = DIMENSIONS[name]
    members = lines.select(natural_key).dropna().distinct()
    if name == "date":
        return members.selectExpr(
            _DATE_KEY,
            natural_key,
            *(f"{part}({natural_key}) AS {part}" for part in _DATE_PARTS),
        )
    if name == "product":
        members = members.join(get_latest_descriptions(staging), natural_key, "left")
    return with_running_aggregates(
        members, [natural_key], **{f"{name}_key": total("1")}
    ).select(f"{name}_key", *members.columns)
