"""Monetary expressions and the aggregates shared by all sales reports.

"Gross" includes all lines and "net" excludes cancellations. Cancellations are negative, so net is
usually the larger of the two.
"""

from __future__ import annotations

from tallymill.functions.numbers import finite_or_null

MONEY_TYPE = "decimal(18,2)"


def line_total(quantity: str, unit_price: str) -> str:
    """Multiply quantity by price and round half-even to cents in double arithmetic: 1.015 gives 1.01."""
    return finite_or_null(f"rint(double({quantity}) * {unit_price} * 100D) / 100D")


def round_to_money(amount: str) -> str:
    """Convert a double to ``MONEY_TYPE``, rounding its printed value half away from zero: 1.005 gives 1.01.

    NaN becomes null. Overflow fails the job regardless of the session's ANSI mode.
    """
    overflow_error = (
        f"raise_error(concat('Amount does not fit {MONEY_TYPE}: ', string({amount})))"
    )
    return f"if({amount} IS NULL OR isnan({amount}), NULL, coalesce(try_cast({amount} AS {MONEY_TYPE}), {overflow_error}))"


def cast_to_money(amount: str) -> str:
    """Cast an exact amount back to ``MONEY_TYPE``, since summing widens decimal precision."""
    return f"cast({amount} AS {MONEY_TYPE})"


def money_sum(amount: str) -> str:
    """Return an aggregate expression that sums the non-null amounts, defaulting to 0 if there are none."""
    return cast_to_money(f"coalesce(sum({amount}), 0)")


GROSS_REVENUE = money_sum("line_total")
NET_REVENUE = money_sum("if(NOT is_cancellation, line_total, NULL)")
NET_QUANTITY = "coalesce(sum(if(NOT is_cancellation, quantity, NULL)), 0L)"
