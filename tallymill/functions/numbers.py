"""Lenient numeric parsing: text that is not a plain decimal number returns null instead of raising an error.

Arguments are evaluated several times, so pass columns that are already trimmed.
"""

from __future__ import annotations

from tallymill.functions.literals import literal

# Spark's built-in cast would also accept 1d, 0x1p3 and inf.
_NUMBER_PATTERN = literal(
    r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
)
_SHORT_INTEGER_PATTERN = literal(r"\A[+-]?[0-9]{1,18}+(?:\.0*+)?\z")


def parse_integer(text: str) -> str:
    """Parse ``text`` as a 64-bit integer, or null: ``12.0`` and ``1e2`` are valid, ``1.5`` is not.

    A value in nonstandard notation is integral if the nearest integer has the same significant digits.
    Unlike comparing doubles or decimals, this check works for any number of digits.
    """
    significant_digits = f"btrim(regexp_replace({text}, '[eE].*|[^0-9]', ''), '0')"
    nearest_integer = f"try_cast(try_cast({text} AS decimal(20,0)) AS bigint)"
    return f"""CASE
        WHEN {text} RLIKE {_SHORT_INTEGER_PATTERN} THEN try_cast(substring_index({text}, '.', 1) AS bigint)
        WHEN {text} RLIKE {_NUMBER_PATTERN} THEN CASE
            WHEN abs(try_cast({text} AS double)) < 1 THEN if({text} RLIKE '^[^eE]*[1-9]', NULL, 0L)
            WHEN {significant_digits} = btrim(string({nearest_integer}), '-0') THEN {nearest_integer}
        END
    END"""


def finite_or_null(value: str) -> str:
    """Return the double ``value``, or null if it is infinite or NaN. Adding zero normalizes -0.0 to 0.0."""
    return f"if(abs({value}) < double('Infinity'), {value} + 0D, NULL)"


def parse_double(text: str) -> str:
    """Parse ``text`` as the nearest double, or null if it is invalid or not finite."""
    return finite_or_null(
        f"if({text} RLIKE {_NUMBER_PATTERN}, try_cast({text} AS double), NULL)"
    )
