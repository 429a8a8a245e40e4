"""Type inference for undeclared string columns, based on a full scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    format_string,
    greatest,
    length,
    lit,
    posexplode,
    when,
)

from grantmill.functions.decimals import (
    NULL_TEXTS,
    fits_double,
    is_number,
    decimal_exponent,
    significant_digits,
)
from grantmill.functions.names import array_of, quoted

_MAX_DECIMAL_PRECISION = 38


def with_lossless_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each of the string ``columns`` to the first of int, bigint, double and decimal that fits all its values.

    A column stays a string if any value is non-numeric (such as a code with leading zeros) or it needs more than 38
    digits. In numeric columns, common spellings of NaN and infinity become null. An empty column is cast to int.
    """
    if not columns:
        return df
    types = dict.fromkeys(columns, "int")
    cells = df.select(posexplode(array_of("{0}", columns)).alias("position", "value"))
    non_null_cells = cells.where(~_is_null_or_non_finite(col("value")))
    types |= {
        columns[position]: dtype
        for position, dtype in non_null_cells.groupBy("position")
        .agg(_narrowest_type())
        .collect()
    }
    numeric_columns = {
        name: col(quoted(name)) for name, dtype in types.items() if dtype != "string"
    }
    return df.withColumns(
        {
            name: when(~_is_null_or_non_finite(column), column.cast(types[name]))
            for name, column in numeric_columns.items()
        }
    )


def _is_null_or_non_finite(text: Column) -> Column:
    return text.isin(*NULL_TEXTS) | text.rlike(r"(?i)\A[-+]?(nan|inf|infinity)\z")


def _narrowest_type() -> Column:
    """Return an aggregate expression for the narrowest type that fits every string in ``value``."""
    value = col("value")
    n_digits = length(significant_digits(value))
    exponent = when(is_number(value) & (n_digits > 0), decimal_exponent(value))
    integer_digits, scale = (
        greatest(F.max(digits), lit(0)) for digits in (exponent, n_digits - exponent)
    )
    decimal_type = format_string(f"decimal({_MAX_DECIMAL_PRECISION},%d)", scale)
    return (
        when(~bool_and(is_number(value)), "string")
        .when(bool_and(value.try_cast("int").isNotNull()), "int")
        .when(bool_and(value.try_cast("bigint").isNotNull()), "bigint")
        .when(bool_and(fits_double(value)), "double")
        .when(integer_digits + scale <= _MAX_DECIMAL_PRECISION, decimal_type)
        .otherwise("string")
    )
