"""Numeric string parsing and percentage calculation."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    left,
    length,
    lit,
    nanvl,
    regexp_replace,
    rint,
    translate,
    trim,
    try_divide,
    when,
)

_AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
_DECIMAL_CHARS_PATTERN = r"^ *+[-+.0-9eE]++ *+\z"
_CODE_PATTERN = r"^[0-9]{1,9}\z"


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null.

    A value modulo infinity is the value itself if it is finite, and NaN otherwise.
    Unlike a comparison, this evaluates an expensive ``value`` expression only once.
    """
    return nanvl(value % math.inf, lit(None))


def read_amount(text: Column) -> Column:
    """Parse an amount that may contain spaces, a decimal comma or a trailing dot; return null if it is invalid."""
    cleaned = regexp_replace(translate(text, ", ", "."), r"\.\z", "")
    return when(cleaned.rlike(_AMOUNT_PATTERN), finite(cleaned.try_cast("double")))


def read_decimal(text: Column) -> Column:
    """Parse a finite decimal number; return null for error markers, ``inf`` and any other string."""
    return when(text.rlike(_DECIMAL_CHARS_PATTERN), finite(text.try_cast("double")))


def read_code(text: Column) -> Column:
    """Parse a code of one to nine digits as an integer; return null for any other string."""
    trimmed = trim(text)
    return when(trimmed.rlike(_CODE_PATTERN), trimmed.try_cast("int"))


def strip_float_suffix(text: Column) -> Column:
    """Strip the trailing ``.0`` added when a spreadsheet treats a code as a number."""
    return when(text.endswith(".0"), left(text, length(text) - 2)).otherwise(text)


def percent(part: Column, whole: Column) -> Column:
    """Return one integer as a percentage of another, rounded half-even to two decimals; null if ``whole`` is 0.

    Scaling before dividing keeps rounding ties exact. Adding zero turns -0.0 into 0.0.
    """
    return (
        rint(try_divide(part.cast("double") * 10000, whole.cast("double"))) / 100 + 0.0
    )
