"""Exact monetary sums at roughly the cost of integer addition.

A total is stored as a struct of three 64-bit *limbs*, in units of 1, 10^9 and 10^18 cents. Typical amounts take a
fast path: they are rounded with a few floating-point operations and added to the low limb only. High-precision
decimals, which allocate an object per value, are used only for the rare amounts of ten million euros or more.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    format_string,
    lit,
    raise_error,
    signum,
    struct,
    when,
)

# Exclusive upper bound on an amount, in euros. The limbs can sum 900 million maximum-size amounts without overflow,
# or nine billion amounts below a tenth of this limit.
MONEY_LIMIT = 1e26

_LIMB_BASE = 10**9
_FAST_PATH_LIMIT = _LIMB_BASE / 100
_LIMBS = ("low", "middle", "high")


def exact_sum(amount: Column | str) -> Column:
    """Aggregate euro amounts into an exact limb struct, rounding each to the nearest cent; 0 if all are null.

    Rounding follows the decimal representation, with ties away from zero: 1.005 rounds to 1.01.
    A magnitude of ``MONEY_LIMIT`` or more is invalid and fails the job with an error that includes the amount.
    """
    amount = col(amount) if isinstance(amount, str) else amount
    abs_amount = F.abs(amount)
    truncated_cents = (abs_amount * 100).cast("long")
    # The division yields the same double as the half-cent literal, so the comparison matches decimal rounding.
    fast_path_cents = (
        truncated_cents + (abs_amount >= (truncated_cents + 0.5) / 100).cast("long")
    ) * signum(amount).cast("long")

    error_message = format_string(
        f"the amount %s is not money: it must be below {MONEY_LIMIT:g} euros", amount
    )
    decimal_cents = (
        when(abs_amount >= MONEY_LIMIT, raise_error(error_message))
        .otherwise(amount)
        .cast("decimal(28,2)")
        * 100
    )
    is_large = abs_amount >= _FAST_PATH_LIMIT
    return _add_up(
        when(is_large, (decimal_cents % _LIMB_BASE).cast("long")).otherwise(
            fast_path_cents
        ),
        when(
            is_large,
            call_function("div", decimal_cents % _LIMB_BASE**2, lit(_LIMB_BASE)),
        ),
        when(is_large, call_function("div", decimal_cents, lit(_LIMB_BASE**2))),
    )


def merge_exact_sums(column: str) -> Column:
    """Aggregate a column of partial ``exact_sum`` results into one total."""
    return _add_up(*(col(column)[limb] for limb in _LIMBS))


def to_cents(total: Column) -> Column:
    """Convert an ``exact_sum`` result to a decimal number of cents."""
    low, middle, high = (total[limb].cast("decimal(19,0)") for limb in _LIMBS)
    base = lit(Decimal(_LIMB_BASE))
    return ((high * base + middle) * base + low).cast("decimal(38,0)")


def to_euros(total: Column) -> Column:
    """Convert an ``exact_sum`` result to the nearest double in euros."""
    low, middle, high = (total[limb] for limb in _LIMBS)
    fits_double = (middle == 0) & (high == 0) & (F.abs(low) <= 2**53)
    return when(fits_double, low / 100).otherwise(euros(to_cents(total)))


def euros(total_cents: Column | str) -> Column:
    """Convert a decimal number of cents to the nearest double in euros."""
    total_cents = col(total_cents) if isinstance(total_cents, str) else total_cents
    return (total_cents * lit(Decimal("0.01"))).cast("double")


def sum_cents(amount: Column | str) -> Column:
    """Aggregate amounts with ``exact_sum`` and return the total in cents."""
    return to_cents(exact_sum(amount))


def sum_money(amount: Column | str) -> Column:
    """Aggregate amounts with ``exact_sum`` and return the total in euros."""
    return to_euros(exact_sum(amount))


def _add_up(*limb_values: Column) -> Column:
    return struct(
        *(
            coalesce(F.sum(value), lit(0)).alias(limb)
            for limb, value in zip(_LIMBS, limb_values)
        )
    )
