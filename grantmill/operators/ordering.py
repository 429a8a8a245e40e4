"""Running totals, ranks and row numbers within groups that are too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    rank,
    spark_partition_id,
)

from grantmill.operators.joins import left_join
from grantmill.sources.scratch import materialize

SLICE_COLUMN = "_slice"


def slice_by_range(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    weights: Mapping[str, Column],
) -> tuple[DataFrame, DataFrame]:
    """Range-partition the rows into similarly sized slices. Return the rows with ``SLICE_COLUMN``, and the totals.

    The totals have one row per group and slice. For each weight they hold its sum in the slice (``slice_<name>``),
    in the group's preceding slices (``before_<name>``) and in the whole group (``group_<name>``). The slices are
    materialized first because range boundaries are sampled and must not change between the two reads.
    """
    sliced_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            SLICE_COLUMN, spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals_df = sliced_df.groupBy(*group_cols, SLICE_COLUMN).agg(
        *(F.sum(w).alias(f"slice_{name}") for name, w in weights.items())
    )
    return sliced_df, totals_df.select(
        "*",
        *(
            coalesce(F.sum(f"slice_{name}").over(preceding_window), lit(0)).alias(
                f"before_{name}"
            )
            for name in weights
        ),
        *(
            F.sum(f"slice_{name}").over(group_window).alias(f"group_{name}")
            for name in weights
        ),
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    weights: Mapping[str, Column],
) -> DataFrame:
    """Add ``running_<name>`` (including the current row) and ``group_<name>`` for each weight.

    A window over ``group_cols`` would sort each group in a single task. Instead, each slice from
    ``slice_by_range`` is summed independently and offset by the total of the preceding slices.

    ``order_by`` must have no ties within a group.
    """
    sliced_df, totals_df = slice_by_range(df, group_cols, order_by, weights)
    slice_window = (
        Window.partitionBy(*group_cols, SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_sums_df = sliced_df.withColumns(
        {f"running_{name}": F.sum(w).over(slice_window) for name, w in weights.items()}
    )
    return (
        left_join(
            partial_sums_df, totals_df, [*group_cols, SLICE_COLUMN], null_safe=True
        )
        .withColumns(
            {
                f"running_{name}": col(f"running_{name}") + col(f"before_{name}")
                for name in weights
            }
        )
        .drop(
            SLICE_COLUMN,
            *(f"{prefix}_{name}" for prefix in ("slice", "before") for name in weights),
        )
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group. The ordering must have no ties.

    Works like ``with_running_totals``, but rows are numbered as each slice is written, so they are shuffled only once.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    sliced_df = materialize(
        sorted_df.withColumns(
            {
                SLICE_COLUMN: spark_partition_id(),
                output_col: monotonically_increasing_id(),
            }
        )
    )
    stats_df = sliced_df.groupBy(*group_cols, SLICE_COLUMN).agg(
        count("*").alias("_rows"), F.max(output_col).alias("_last")
    )
    offset = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy(SLICE_COLUMN)
    ) - col("_last")
    joined_df = left_join(
        sliced_df,
        stats_df.select(*group_cols, SLICE_COLUMN, offset.alias("_shift")),
        [*group_cols, SLICE_COLUMN],
        null_safe=True,
    )
    return joined_df.withColumn(output_col, col(output_col) + col("_shift")).drop(
        SLICE_COLUMN, "_shift"
    )


def with_descending_rank(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's rank: 1 plus the number of rows in its group with a greater, non-null ``value_col``."""
    value_counts_df = df.groupBy(*group_cols, value_col).count()
    ranks_df = with_running_totals(
        value_counts_df, group_cols, [desc(value_col)], {"rows": col("count")}
    ).select(
        *group_cols,
        value_col,
        (col("running_rows") - col("count") + 1).alias(output_col),
    )
    return left_join(df, ranks_df, [*group_cols, value_col])


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based row number in ``place``.

    Spark applies the limit within each input partition before the shuffle, so the window never processes
    a whole group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= limit)


def max_rows_per_group(
    df: DataFrame, group_cols: Sequence[str], value: Column
) -> DataFrame:
    """Return all rows tied for their group's maximum non-null ``value``. Spark also limits these before the shuffle."""
    ranked_df = df.withColumn("_value", value).withColumn(
        "_rank",
        rank().over(Window.partitionBy(*group_cols).orderBy(desc_nulls_last("_value"))),
    )
    return ranked_df.where("_rank = 1 AND _value IS NOT NULL").drop("_value", "_rank")
