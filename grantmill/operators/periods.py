"""Look up lagged values in a yearly history table.

A *history* has one row per ``key`` and year. The ``_lags`` functions return a lookup table with one row
per key and reference year and a struct ``t<lag>`` per lag, so that a single join covers all lags.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_overlap,
    col,
    collect_list,
    explode,
    first,
    get,
    last,
    lit,
    struct,
    try_add,
    try_subtract,
    when,
)

from grantmill.operators.joins import anti_join, semi_join, match
from grantmill.sources.scratch import materialize

# A key requested by more than this many groups is treated as a hot key, as it could skew its bucket.
MOST_GROUPS = 200


def exact_lags(
    history_df: DataFrame, key: Sequence[str], year_col: str, lags: Sequence[int]
) -> DataFrame:
    """Build a lookup where ``t<lag>`` is the history row for exactly the reference year minus ``lag``, or null."""
    # Each key has few years. Partitioning by key first avoids shuffling the exploded rows for each lag.
    exploded_df = history_df.repartition(*key).select(
        *key,
        year_col,
        _values(history_df, key).alias("values"),
        explode(lit(list(lags))).alias("lag"),
    )
    return _pivot_lags(exploded_df, key, year_col, lags)


def exact_lags_for_keys(
    history_df: DataFrame,
    requests_df: DataFrame,
    key: Sequence[str],
    year_col: str,
    lags: Sequence[int],
    bucketed_by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``exact_lags`` for only the keys and years in ``requests_df``.

    A history bucketed by part of its key is not shuffled. ``requests_df`` is deduplicated by key and year first,
    so even a hot key sends only a few rows to its bucket.
    """
    lookup_keys_df = (
        requests_df.select(*key, year_col)
        .distinct()
        .withColumn("lag", explode(lit(list(lags))))
    )
    values_df = history_df.select(
        *key, year_col, _values(history_df, key).alias("values")
    )
    matched_df = match(
        values_df,
        lookup_keys_df.withColumn(year_col, try_subtract(year_col, "lag")),
        [*key, year_col],
        bucketed_by=bucketed_by,
    )
    return _pivot_lags(matched_df, key, year_col, lags)


def collect_lagged_rows(
    history_df: DataFrame,
    requests_df: DataFrame,
    key: Sequence[str],
    year_col: str,
    lags: Sequence[int],
    bucketed_by: Sequence[str] = (),
) -> DataFrame:
    """Group ``requests_df`` by all columns but the year and collect the history rows at ``lags`` into ``earlier``.

    A history row appears once per group, however many years refer to it, and groups with no match are dropped. If the
    history is bucketed by part of its key, the groups are shuffled to its buckets. Hot keys use a separate regular join.
    """
    groups_df = (
        requests_df.distinct()
        .groupBy(*requests_df.drop(year_col).columns)
        .agg(collect_list(year_col).alias("_years"))
    )
    values_df = history_df.groupBy(*key).agg(
        collect_list(_values(history_df, key)).alias("earlier")
    )
    hot_keys_df = materialize(
        groups_df.groupBy(*key).count().where(col("count") > MOST_GROUPS).select(*key)
    )
    non_hot_df = match(
        anti_join(groups_df, hot_keys_df, key), values_df, key, bucketed_by=bucketed_by
    )
    matched_df = non_hot_df.unionByName(
        match(
            semi_join(groups_df, hot_keys_df, key),
            semi_join(values_df, hot_keys_df, key),
            key,
        )
    )

    def matches_any_lag(row: Column) -> Column:
        return arrays_overlap(
            "_years", array(*(try_add(row[year_col], lit(lag)) for lag in lags))
        )

    return (
        matched_df.withColumn("earlier", F.filter("earlier", matches_any_lag))
        .where("size(earlier) > 0")
        .drop("_years")
    )


def row_at_lag(year_col: str, lag: int) -> Column:
    """Return the element of ``earlier`` (see ``collect_lagged_rows``) for the row's year minus ``lag``, or null."""
    position = array_position(
        col("earlier")[year_col], try_subtract(year_col, lit(lag))
    )
    return get("earlier", position.cast("int") - 1)


def as_of_lags(
    history_df: DataFrame,
    requests_df: DataFrame,
    key: Sequence[str],
    year_col: str,
    lags: Sequence[int],
) -> DataFrame:
    """For each requested key and year, set ``t<lag>`` to the latest history row as of that year minus ``lag``.

    ``requests_df`` is deduplicated by key and year first, so a window holds only a few rows per year even for hot keys.
    """
    lookup_keys_df = (
        requests_df.where(col(year_col).isNotNull())
        .select(*key, year_col)
        .distinct()
        .withColumn("is_asked", lit(True))
    )
    values_df = history_df.select(
        *key, year_col, _values(history_df, key).alias("values")
    )
    year_window = Window.partitionBy(*key).orderBy(col(year_col).cast("long"))
    lag_cols = {
        f"t{lag}": last("values", ignorenulls=True).over(
            year_window.rangeBetween(Window.unboundedPreceding, -lag)
        )
        for lag in lags
    }
    timeline_df = values_df.unionByName(lookup_keys_df, allowMissingColumns=True)
    return (
        timeline_df.withColumns(lag_cols)
        .where("is_asked")
        .select(*key, year_col, *lag_cols)
    )


def _pivot_lags(
    lagged_df: DataFrame, key: Sequence[str], year_col: str, lags: Sequence[int]
) -> DataFrame:
    return lagged_df.groupBy(*key, try_add(year_col, "lag").alias(year_col)).agg(
        *(
            first(when(col("lag") == lag, col("values")), ignorenulls=True).alias(
                f"t{lag}"
            )
            for lag in lags
        )
    )


def _values(history_df: DataFrame, key: Sequence[str]) -> Column:
    return struct(*(name for name in history_df.columns if name not in key))
