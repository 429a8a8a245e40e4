"""Inspect numeric strings in undeclared columns by their digits, to avoid losing precision to a narrow type."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    length,
    lit,
    ltrim,
    overlay,
    regexp_extract,
    regexp_replace,
    repeat,
    rpad,
    rtrim,
    substring_index,
    when,
)

from grantmill.functions.numbers import finite

# Placeholders that exports use for missing values.
NULL_TEXTS = ("nan", "<NA>")

_NUMBER_PATTERN = r"\A[-+]?+(?:(?:0|[1-9][0-9]*+)(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][-+]?+0*[0-9]{1,18})?+\z"
_CANONICAL_FORM_PATTERN = r"\A(?:0|-?[1-9][0-9]*+(?:\.[0-9]*[1-9])?)\z"

# Fractions with more leading zeros than this after the decimal point use exponent notation.
_MAX_LEADING_ZEROS = 20

# A non-zero number that differs from its canonical form at most by trailing zeros and a trailing decimal point.
_PLAIN_FRACTION_PATTERN = (
    rf"\A-?+(?:[1-9][0-9]*+\.|0\.0{{0,{_MAX_LEADING_ZEROS}}}+[1-9])[0-9]*+\z"
)


def is_number(text: Column) -> Column:
    """Check whether a string is a finite decimal number. Spaces and zero-padded codes like ``007`` are rejected."""
    return text.rlike(_NUMBER_PATTERN) & finite(text.try_cast("double")).isNotNull()


def significant_digits(number: Column) -> Column:
    """Return the mantissa digits of a numeric string, without leading or trailing zeros."""
    return btrim(_mantissa_digits(number), lit("0"))


def decimal_exponent(number: Column) -> Column:
    """Return the decimal point's offset from the start of ``significant_digits``: 3 for 120, and -1 for 0.05."""
    scale = length(regexp_extract(number, r"\.([0-9]*)", 1))
    exponent = coalesce(regexp_extract(number, "[eE](.*)", 1).try_cast("long"), lit(0))
    return length(ltrim(_mantissa_digits(number), lit("0"))) - scale + exponent


def canonical_form(number: Column) -> Column:
    """Normalise a numeric string without losing precision: ``1.50``, ``+1.5`` and ``15e-1`` all become ``1.5``."""
    digits = significant_digits(number)
    exponent = decimal_exponent(number)
    zero = lit("0")
    point_offset = exponent.cast("int")
    unsigned = (
        when(
            exponent < -_MAX_LEADING_ZEROS,
            concat(lit("0."), digits, lit("e"), exponent),
        )
        .when(exponent <= 0, concat(lit("0."), repeat(zero, -point_offset), digits))
        .when(exponent < length(digits), overlay(digits, lit("."), point_offset + 1, 0))
        .otherwise(rpad(digits, point_offset, zero))
    )
    signed = concat(when(number.startswith("-"), "-").otherwise(""), unsigned)
    return (
        when(number.rlike(_CANONICAL_FORM_PATTERN), number)
        .when(
            number.rlike(_PLAIN_FRACTION_PATTERN), rtrim(rtrim(number, zero), lit("."))
        )
        .when(digits == "", zero)
        .otherwise(signed)
    )


def fits_double(number: Column) -> Column:
    """Check whether a numeric string fits in a double: exactly for integers, to 17 significant digits otherwise."""
    is_exact = (
        substring_index(number, ".", 1)
        .try_cast("long")
        .between(-(1 << 53), 1 << 53)
        .eqNullSafe(True)
    )
    digits = significant_digits(number)
    value = number.try_cast("double")
    is_within_precision = (length(digits) <= 17) & (F.abs(value) > 1e-300)
    round_trips = digits == significant_digits(value.cast("string"))
    return when(number.rlike(r"\A[-+]?[0-9]+(\.0*)?\z"), is_exact).otherwise(
        is_within_precision | round_trips
    )


def _mantissa_digits(number: Column) -> Column:
    return regexp_replace(number, "[eE].*|[^0-9]", "")
