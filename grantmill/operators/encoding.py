"""Encode categorical columns and normalize numeric columns for use as model features."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    lit,
    map_from_arrays,
    nullifzero,
    posexplode,
)

from grantmill.functions.names import (
    array_of,
    label_of,
    labels_where,
    quoted,
    text_array,
)
from grantmill.operators.joins import left_join
from grantmill.operators.ordering import with_row_number
from grantmill.sources.scratch import materialize

# The distinct values of each categorical column, in code point order.
Categories = Mapping[str, Sequence[str]]


def category_values(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the distinct non-null values of string columns per group, as ``column_name`` and ``value`` rows."""
    column_name = text_array(columns)[col("position")].alias("column_name")
    return _distinct_column_values(df, group_cols, columns).select(
        *group_cols, column_name, "value"
    )


def collect_categories(values_df: DataFrame) -> dict[tuple, Categories]:
    """Collect ``category_values`` to the driver by group, as needed to build a schema with one column per value."""
    categories = defaultdict(lambda: defaultdict(list))
    for *group_key, column, value in sorted(values_df.collect()):
        categories[tuple(group_key)][column].append(value)
    return {
        group_key: dict(values_by_column)
        for group_key, values_by_column in categories.items()
    }


def labels(categories: Categories) -> list[str]:
    """Return a ``<column>_<value>`` label for every category value."""
    return [
        f"{column}_{value}" for column, values in categories.items() for value in values
    ]


def one_hot_encode(
    df: DataFrame, categories: Categories, output_names: Mapping[str, str]
) -> DataFrame:
    """Add a 0/1 column per value, named ``output_names[label]``. Null and unknown values encode as all zeros."""
    index_cols = {
        f"_place_{i}": array_position(text_array(values), col(quoted(column)))
        for i, (column, values) in enumerate(categories.items())
    }
    flags = [
        f"if({index_col} = {position}, 1, 0)"
        for index_col, values in zip(index_cols, categories.values())
        for position in range(1, len(values) + 1)
    ]
    encoded = df.withColumns(index_cols).selectExpr("*", *flags).drop(*index_cols)
    return encoded.toDF(
        *df.columns, *(output_names[label] for label in labels(categories))
    )


def pivot_flags(
    df: DataFrame,
    key: Sequence[str],
    column: str,
    flag: Column,
    output_names: Mapping[str, str],
) -> DataFrame:
    """Pivot ``column`` to one row per key. Each ``output_names[value]`` column holds the maximum ``flag``, or 0."""
    indexed = df.select(
        *key,
        array_position(text_array(output_names), col(column)).alias("place"),
        flag.alias("flag"),
    )
    pivoted = (
        indexed.groupBy(*key)
        .pivot("place", list(range(1, len(output_names) + 1)))
        .max("flag")
    )
    return pivoted.fillna(0, subset=pivoted.columns[len(key) :]).toDF(
        *key, *output_names.values()
    )


def flags_by_label(columns: Sequence[str]) -> Column:
    """Pack generated 0/1 columns into a map from exact label to flag, in code point order."""
    sorted_columns = sorted(columns, key=label_of)
    return map_from_arrays(
        text_array(map(label_of, sorted_columns)),
        array_of("{0}", sorted_columns).cast("array<int>"),
    )


def active_labels(columns: Sequence[str]) -> Column:
    """Return the exact labels of the generated columns that equal 1, in code point order."""
    return labels_where("{0} = 1", columns)


def ordinal_encode(
    df: DataFrame, group_cols: Sequence[str], output_names: Mapping[str, str]
) -> DataFrame:
    """For each string column, add the value's zero-based index in its group's sorted distinct values; null is -1."""
    columns = list(output_names)
    indexed = materialize(
        with_row_number(
            _distinct_column_values(df, group_cols, columns),
            [*group_cols, "position"],
            ["value"],
            "place",
        )
    )
    for position, (column, output_name) in enumerate(output_names.items()):
        codes = indexed.where(col("position") == position).select(
            *group_cols,
            col("value").alias(column),
            (col("place") - 1).alias(output_name),
        )
        df = left_join(df, codes, [*group_cols, column])
    return df.fillna(-1, subset=list(output_names.values()))


def l2_normalize_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Divide ``columns`` by their row-wise L2 norm. Nulls and all-zero rows are left unchanged."""
    scaled_columns = set(columns)
    squares = (f"coalesce({name} * {name}, 0D)" for name in map(quoted, columns))
    norm = expr("sqrt(" + " + ".join(["0D", *squares]) + ")")
    return df.withColumn("_divisor", coalesce(nullifzero(norm), lit(1.0))).selectExpr(
        *(
            (
                f"{quoted(name)} / _divisor AS {quoted(name)}"
                if name in scaled_columns
                else quoted(name)
            )
            for name in df.columns
        )
    )


def _distinct_column_values(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    cells = df.select(
        *group_cols, posexplode(array_of("{0}", columns)).alias("position", "value")
    )
    return cells.where(col("value").isNotNull()).distinct()
