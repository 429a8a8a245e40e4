"""Equi-joins that always allow Spark to split skewed partitions.

Adaptive query execution splits a skewed join partition only if both sides come directly from a shuffle and
nothing downstream relies on the join's partitioning. Joining an aggregate back to its input, the most
common step in this library, does not qualify: Spark reuses the aggregate's partitioning and sends the
whole hot key to one task. Adding a hash of the key to the join condition forces a separate shuffle on each side and
leaves no partitioning to reuse. As the leading join key, the hash also avoids most string comparisons in the sort.

Within a job, Spark reuses a partitioning on any subset of the join key so that rows stay in their buckets. In that
case the other side's key is wrapped in a no-op expression, except for the columns listed in ``bucketed_by``.

No join hints are used. Spark broadcasts a side only when its measured size is below the session's threshold.
"""

import zlib
from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from grantmill.functions.names import quoted
from grantmill.session import REQUIRE_ALL_CLUSTER_KEYS


def left_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    *,
    null_safe: bool = False,
    bucketed_by: Sequence[str] = (),
) -> DataFrame:
    """Left join ``df`` with ``lookup``. The added columns are null for unmatched rows.

    Nulls in ``bucketed_by`` columns never match, even if the join is ``null_safe``.
    """
    return _join(df, lookup, on, "left", null_safe, bucketed_by)


def match(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    *,
    null_safe: bool = False,
    bucketed_by: Sequence[str] = (),
) -> DataFrame:
    """Inner join ``left`` with ``right``."""
    return _join(left, right, on, "inner", null_safe, bucketed_by)


def semi_join(
    df: DataFrame, keys: DataFrame, on: Sequence[str], *, null_safe: bool = False
) -> DataFrame:
    """Return the rows of ``df`` whose join key is in ``keys``. Skew is handled only on the ``df`` side."""
    return _join(df, keys.select(*on), on, "left_semi", null_safe)


def anti_join(
    df: DataFrame, keys: DataFrame, on: Sequence[str], *, null_safe: bool = False
) -> DataFrame:
    """Return the rows of ``df`` whose join key is not in ``keys``. Skew is handled only on the ``df`` side."""
    return _join(df, keys.select(*on), on, "left_anti", null_safe)


def with_match_flag(
    df: DataFrame, keys: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column ``flag_col`` indicating whether the row's join key is in ``keys``."""
    distinct_keys = keys.select(*on).distinct().withColumn(flag_col, lit(True))
    return left_join(df, distinct_keys, on).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def union_by_name(
    dfs: Iterable[DataFrame], *, allow_missing: bool = False
) -> DataFrame:
    """Union several DataFrames, aligning columns by name."""
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=allow_missing), dfs
    )


def spread(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Repartition ahead of a row explosion. The explicit count stops Spark from coalescing small partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_cols
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    null_safe: bool,
    bucketed_by: Sequence[str] = (),
) -> DataFrame:
    for name in on:
        if left.schema[name].dataType != right.schema[name].dataType:
            raise TypeError(
                f"join key {name} has different types on the two sides, so its hashes would differ"
            )
    left_keys = [quoted(name) for name in on]
    right_keys = [f"_other_key_{i}" for i in range(len(on))]
    # Use a different seed per lookup, or the next join on the same key would reuse this join's partitioning.
    seed = zlib.crc32(repr((how, right.columns)).encode())
    conditions = [
        f"xxhash64({seed}, {', '.join(left_keys)}) = xxhash64({seed}, {', '.join(right_keys)})"
    ]
    eq_template = "{0} = {1}"
    if null_safe:
        eq_template = "{0} <=> {1}"
    elif left.sparkSession.conf.get(REQUIRE_ALL_CLUSTER_KEYS).lower() == "false":
        eq_template = (
            "greatest({0}, {0})" if how == "inner" else "{0}"
        ) + " = greatest({1}, {1})"
    conditions += [
        f"{a} = {b}" if name in bucketed_by else eq_template.format(a, b)
        for name, a, b in zip(on, left_keys, right_keys)
    ]
    return left.join(
        right.withColumnsRenamed(dict(zip(on, right_keys))),
        expr(" AND ".join(conditions)),
        how,
    ).drop(*right_keys)
