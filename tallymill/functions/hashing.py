"""Hash expressions for rows and groups of rows.

Hashes are 128-bit, so the collision probability across a trillion distinct rows is about 1 in 10^15.
They detect identical content but are not cryptographically secure against deliberate collisions.
"""

from __future__ import annotations

from collections.abc import Iterable

ROW_HASH_COLUMNS = ("_hash_low", "_hash_high")

# Aggregate expression: an order-independent, duplicate-sensitive hex digest of a group's ROW_HASH_COLUMNS.
# It is built from sums, so each task partially aggregates its rows and no group is collected in one place.
MULTISET_DIGEST = "sha2(concat_ws(':', count(*), {}), 256)".format(
    ", ".join(f"sum(cast({column} AS decimal(28,0)))" for column in ROW_HASH_COLUMNS)
)


def row_hash(exprs: Iterable[str]) -> list[str]:
    """Return expressions that hash a row's values into ``ROW_HASH_COLUMNS``.

    ``xxhash64`` skips nulls, so each value is followed by a null flag. This makes the hash null-safe:
    nulls match each other, differ from empty strings, and affect the hash by their position.
    """
    hash_inputs = ", ".join(f"{expr}, {expr} IS NULL" for expr in exprs)
    return [
        f"xxhash64({seed}, {hash_inputs}) AS {column}"
        for seed, column in enumerate(ROW_HASH_COLUMNS)
    ]


def uniform_hash(*columns: str) -> str:
    """Hash columns to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return f"(shiftrightunsigned(xxhash64({', '.join(columns)}), 11) / {2**53}D)"
