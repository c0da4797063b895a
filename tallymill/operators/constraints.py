"""Not-null and unique constraints, validated with queries because Parquet does not enforce them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallymill.operators.frames import aggregate, union_all


class ConstraintViolation(ValueError):
    """Raised when rows violate a constraint of the target table."""


def find_duplicate_keys(df: DataFrame, key: str, *agg_exprs: str) -> DataFrame:
    """Return duplicate values of ``key`` with their ``row_count``, treating nulls as equal."""
    return aggregate(df, [key], "count(*) AS row_count", *agg_exprs).filter(
        "row_count > 1"
    )


def find_missing_keys(
    df: DataFrame, parent: DataFrame, key: str, *agg_exprs: str
) -> DataFrame:
    """Return non-null values of ``key`` missing from ``parent``, with their ``row_count`` in ``df``."""
    key_counts = aggregate(
        df.filter(f"{key} IS NOT NULL"), [key], "count(*) AS row_count", *agg_exprs
    )
    return key_counts.join(parent.select(key).distinct(), key, "left_anti")


@dataclass(frozen=True)
class Constraints:
    """Table constraints. The sequential ``row_id`` and each of the ``keys`` must be unique and not null."""

    row_id: str
    keys: tuple[str, ...] = ()
    also_not_null: tuple[str, ...] = ()

    @property
    def unique(self) -> tuple[str, ...]:
        return self.row_id, *self.keys

    @property
    def not_null(self) -> tuple[str, ...]:
        return *self.unique, *self.also_not_null

    def alarms(self, df: DataFrame) -> DataFrame:
        """Return a DataFrame that is non-empty only if a constraint is violated. Cheaper than ``violations``.

        Sequential IDs are checked with bitmaps, which shuffles one bit per row instead of the full ID.
        """
        distinct_id_count = (
            f"bitmap_count(bitmap_construct_agg(bitmap_bit_position({self.row_id})))"
        )
        bucket_checks = aggregate(
            df.selectExpr(
                self.row_id,
                f"{' OR '.join(f'{name} IS NULL' for name in self.not_null)} AS has_null",
            ),
            [f"bitmap_bucket_number({self.row_id})"],
            f"bool_or(has_null) OR count(*) > {distinct_id_count} AS alarm",
        )
        duplicate_checks = (
            find_duplicate_keys(df, key).selectExpr("true AS alarm")
            for key in self.keys
        )
        return union_all(
            [bucket_checks.filter("alarm").select("alarm"), *duplicate_checks]
        )

    def violations(self, df: DataFrame) -> DataFrame:
        """Return one row per constraint with ``column_name``, ``constraint_kind`` and ``violating_rows``."""
        null_counts = df.selectExpr(
            *(f"count_if({name} IS NULL) AS {name}" for name in self.not_null)
        )
        null_counts = null_counts.unpivot(
            [], list(self.not_null), "column_name", "violating_rows"
        )
        duplicate_counts = (
            find_duplicate_keys(df.filter(f"{name} IS NOT NULL"), name).selectExpr(
                f"'{name}' AS column_name",
                "'unique' AS constraint_kind",
                "coalesce(sum(row_count), 0) AS violating_rows",
            )
            for name in self.unique
        )
        return union_all(
            [
                null_counts.selectExpr(
                    "column_name", "'not_null' AS constraint_kind", "violating_rows"
                ),
                *duplicate_counts,
            ]
        )
