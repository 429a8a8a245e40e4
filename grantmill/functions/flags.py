"""Binary (0/1) feature expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import when


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def flag_or_null(condition: Column) -> Column:
    """Return 1 if the condition is true, 0 if it is false, and null if it is null."""
    return condition.cast("int")
