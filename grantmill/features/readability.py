"""Detect date and amount strings that cannot be parsed."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, when

from grantmill.functions.dates import read_date
from grantmill.functions.numbers import read_amount
from grantmill.sources.schemas import APPLICATION_DATE_TEXTS
from grantmill.vocabulary import LINE_DATE_STRING_COLUMNS

# Source columns that store dates or an amount as strings.
DATE_TEXT_COLUMNS = (*APPLICATION_DATE_TEXTS, "evt_data", *LINE_DATE_STRING_COLUMNS)
AMOUNT_TEXT_COLUMN = "pg_valor_doc"

PARSE_ERRORS_COLUMN = "unreadable_texts"


def find_unparseable_cells(df: DataFrame, key: Iterable[str]) -> DataFrame:
    """Return the ``key`` columns, ``column_name`` and ``raw_text`` for each non-null value that fails to parse."""
    columns = [
        name for name in (*DATE_TEXT_COLUMNS, AMOUNT_TEXT_COLUMN) if name in df.columns
    ]
    stack_args = ", ".join(f"'{name}', {name}" for name in columns)
    cells_df = df.selectExpr(
        *key, f"stack({len(columns)}, {stack_args}) AS (column_name, raw_text)"
    )
    text = col("raw_text")
    parse_failed = when(
        col("column_name") == AMOUNT_TEXT_COLUMN, read_amount(text).isNull()
    ).otherwise(read_date(text).isNull())
    return cells_df.where(text.isNotNull() & parse_failed)


def with_parsed_values(df: DataFrame) -> DataFrame:
    """Parse the date and amount columns, recording the raw strings that fail in ``PARSE_ERRORS_COLUMN``."""
    columns = [
        name for name in (*DATE_TEXT_COLUMNS, AMOUNT_TEXT_COLUMN) if name in df.columns
    ]
    parsed_columns = {
        name: (read_amount if name == AMOUNT_TEXT_COLUMN else read_date)(col(name))
        for name in columns
    }
    error_exprs = (
        f"if({name} IS NULL, {PARSE_ERRORS_COLUMN}.{name}, NULL) AS {name}"
        for name in columns
    )
    parsed_df = df.withColumns(parsed_columns | {PARSE_ERRORS_COLUMN: struct(*columns)})
    return parsed_df.withColumn(
        PARSE_ERRORS_COLUMN, expr(f"struct({', '.join(error_exprs)})")
    )


def explode_parse_errors(df: DataFrame, key: Iterable[str]) -> DataFrame:
    """Return the ``find_unparseable_cells`` result for the output of ``with_parsed_values``, without reparsing."""
    errors_df = df.select(*key, f"{PARSE_ERRORS_COLUMN}.*")
    return errors_df.unpivot(list(key), None, "column_name", "raw_text").where(
        col("raw_text").isNotNull()
    )
