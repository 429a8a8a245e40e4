"""Count nulls, detect sparse columns and fill nulls in wide tables."""

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_get, col, expr

from grantmill.functions.names import quoted, text_array
from grantmill.operators.joins import union_by_name

MAX_NULL_PERCENT = 5

_COLUMNS_PER_SCAN = 60


def count_nulls(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Return ``n_rows`` and ``n_null`` per group and ``column_name``. Expects a materialized table.

    Spark disables vectorized reads above 100 columns, so the table is scanned in column batches. Each
    row of a batch is encoded as a null bitmask, and only the distinct masks are decoded.
    """
    if columns is None:
        columns = [name for name in df.columns if name not in group_cols]
    masks_df = union_by_name(
        df.selectExpr(
            *group_cols,
            f"{index * _COLUMNS_PER_SCAN} AS start",
            f"{len(batch)} AS width",
            _null_bitmask_sql(batch),
        )
        for index, batch in enumerate(batched(columns, _COLUMNS_PER_SCAN))
    )
    bits_df = (
        masks_df.groupBy(*masks_df.columns)
        .count()
        .selectExpr("*", "explode(sequence(0, width - 1)) AS bit")
    )
    return bits_df.groupBy(
        *group_cols, text_array(columns)[col("start") + col("bit")].alias("column_name")
    ).agg(
        F.sum("count").alias("n_rows"),
        F.sum(col("count") * bit_get("mask", "bit")).alias("n_null"),
    )


def _null_bitmask_sql(columns: Sequence[str]) -> str:
    return (
        " | ".join(
            f"if(isnull({quoted(name)}), {1 << bit}L, 0L)"
            for bit, name in enumerate(columns)
        )
        + " AS mask"
    )


def is_sparse(max_null_percent: int = MAX_NULL_PERCENT) -> Column:
    """Check whether the null rate in ``count_nulls`` output exceeds the threshold, using integer arithmetic."""
    return col("n_null") * 100 > col("n_rows") * max_null_percent


def fill_nulls_where(
    df: DataFrame, conditions: Mapping[str, str], fill_values: Mapping[str, str]
) -> DataFrame:
    """Fill each column's nulls in the rows where its condition is true. Conditions and values are SQL expressions."""
    flag_cols = {
        condition: f"_fill_{index}"
        for index, condition in enumerate(dict.fromkeys(conditions.values()))
    }
    exprs = {name: quoted(name) for name in df.columns}
    for name, condition in conditions.items():
        exprs[name] = (
            f"coalesce({quoted(name)}, if({flag_cols[condition]}, {fill_values[name]}, NULL)) AS {quoted(name)}"
        )
    flagged_df = df.withColumns(
        {flag_col: expr(condition) for condition, flag_col in flag_cols.items()}
    )
    return flagged_df.selectExpr(*exprs.values())
