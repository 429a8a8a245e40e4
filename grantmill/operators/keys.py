"""Deduplicate a table to one row per key, distinguishing exact duplicates from conflicting rows.

Each deduplication is a single aggregation with fixed-size state per key, so the rows of a hot key are
partially aggregated before the shuffle.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bitwise_not,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from grantmill.functions.names import array_of, quoted, text_array
from grantmill.sources.scratch import materialize

IS_CONFLICT = "is_clash"
FINGERPRINT = "fingerprint"


@dataclass(frozen=True)
class Resolved:
    """A deduplicated table with one row per key, where ``is_clash`` flags the keys with conflicting rows."""

    table: DataFrame
    key: Sequence[str]

    @property
    def rows(self) -> DataFrame:
        """The rows whose keys have no conflict."""
        return self.table.where(~col(IS_CONFLICT)).drop(IS_CONFLICT)

    @property
    def clashes(self) -> DataFrame:
        """The keys with conflicting rows."""
        return self.table.where(IS_CONFLICT).select(*self.key)

    def select(self, *columns: Column | str) -> "Resolved":
        """Select the given columns, keeping the key and the conflict flag."""
        return Resolved(self.table.select(*self.key, *columns, IS_CONFLICT), self.key)

    def with_column(self, name: str, value: Column) -> "Resolved":
        return Resolved(self.table.withColumn(name, value), self.key)

    def materialized(
        self, materialize_fn: Callable[[DataFrame], DataFrame] = materialize
    ) -> "Resolved":
        """Materialize the table so that ``rows`` and ``clashes`` do not each recompute the aggregation."""
        return Resolved(materialize_fn(self.table), self.key)


def fingerprint(columns: Iterable[str]) -> Column:
    """Return a null-safe 64-bit hash of the columns: null equals null and differs from every value.

    Comparing fingerprints lets Spark prune the columns that a job does not return before the shuffle.
    They are only compared within a key, so a hash collision hides a conflict with probability 2**-64.
    """
    return expr(
        "xxhash64(0"
        + "".join(f", isnull({name}), {name}" for name in map(quoted, columns))
        + ")"
    )


def deduplicate_rows(df: DataFrame, key: Sequence[str]) -> Resolved:
    """Drop exact duplicates and flag keys whose rows differ. Reuses the ``fingerprint`` column if present."""
    value_cols = _columns_except(df, *key, FINGERPRINT)
    if FINGERPRINT not in df.columns:
        df = df.withColumn(FINGERPRINT, fingerprint(value_cols))
    return _resolve_with_any_row(
        df, key, value_cols, clash=F.min(FINGERPRINT) != F.max(FINGERPRINT)
    )


def resolve_unique_rows(df: DataFrame, key: Sequence[str]) -> Resolved:
    """Flag every key with more than one row as a conflict, even if the rows are identical."""
    return _resolve_with_any_row(
        df, key, _columns_except(df, *key), clash=count("*") > 1
    )


def get_new_rows(
    df: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one row per key not in ``existing_df`` (null-safe). Rows with the same key must be identical."""
    union_df = df.unionByName(
        existing_df.select(*key, lit(True).alias("_is_seen")), allowMissingColumns=True
    )
    new_df = _resolve_with_any_row(
        union_df, key, _columns_except(df, *key), clash=count("_is_seen") > 0
    ).rows
    return new_df.select(*map(quoted, df.columns))


def resolve_latest_rows(
    df: DataFrame, key: Sequence[str], version_col: str
) -> Resolved:
    """Keep the row with the highest non-null ``version_col`` per key, flagging a conflict if tied rows differ."""
    value_cols = _columns_except(df, *key)
    row_hash = col(FINGERPRINT)
    # Find the max and min fingerprint among the rows of the latest version.
    max_hash = F.max(struct(version_col, row_hash))[FINGERPRINT]
    min_hash = bitwise_not(
        F.max(struct(version_col, bitwise_not(row_hash).alias("inverse")))["inverse"]
    )
    latest_df = (
        df.where(col(version_col).isNotNull())
        .withColumn(FINGERPRINT, fingerprint(value_cols))
        .groupBy(*key)
        .agg(
            max_by(struct(*value_cols), version_col).alias("latest"),
            (max_hash != min_hash).alias(IS_CONFLICT),
        )
    )
    return Resolved(latest_df.select(*key, "latest.*", IS_CONFLICT), key)


def get_last_row_per_key(
    df: DataFrame, key: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key, including its nulls. The ordering must have no ties."""
    last_row = max_by(struct(*_columns_except(df, *key)), order_by)
    return df.groupBy(*key).agg(last_row.alias("last")).select(*key, "last.*")


def key_statistics(
    df: DataFrame, group_cols: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Per group, count rows, keys, keys with only exact duplicates, conflicting keys and rows with a null key part."""
    row_hash = fingerprint(_columns_except(df, *group_cols, *key))
    per_key_df = (
        df.withColumn(FINGERPRINT, row_hash)
        .groupBy(*group_cols, *key)
        .agg(
            count("*").alias("n"),
            (F.min(FINGERPRINT) != F.max(FINGERPRINT)).alias(IS_CONFLICT),
        )
    )
    has_null_key = expr(" OR ".join(f"{quoted(name)} IS NULL" for name in key))
    return per_key_df.groupBy(*group_cols).agg(
        F.sum("n").alias("n_rows"),
        count("*").alias("n_keys"),
        count_if((col("n") > 1) & ~col(IS_CONFLICT)).alias("n_repeated_keys"),
        count_if(IS_CONFLICT).alias("n_clashing_keys"),
        F.sum(when(has_null_key, col("n")).otherwise(0)).alias("n_null_key_rows"),
    )


def get_conflict_details(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each conflicting key with its ``n_rows`` and the sorted ``differing_columns``.

    Each column is hashed separately, so a single numeric aggregation compares all of them.
    """
    value_cols = sorted(_columns_except(df, *key))
    diff_flags = array_of(
        "min(xxhash64(isnull({0}), {0})) != max(xxhash64(isnull({0}), {0}))", value_cols
    )
    diff_df = df.groupBy(*key).agg(
        count("*").alias("n_rows"), diff_flags.alias("differs")
    )
    diff_cols = F.filter(text_array(value_cols), lambda _, index: col("differs")[index])
    return diff_df.where(array_contains("differs", True)).select(
        *key, "n_rows", diff_cols.alias("differing_columns")
    )


def _columns_except(df: DataFrame, *excluded: str) -> list[str]:
    return [name for name in df.columns if name not in excluded]


def _resolve_with_any_row(
    df: DataFrame, key: Sequence[str], value_cols: Sequence[str], clash: Column
) -> Resolved:
    # All rows of a non-conflicting key are identical, so max() simply returns their shared value.
    value_aggs = [expr(f"max({name}) AS {name}") for name in map(quoted, value_cols)]
    return Resolved(df.groupBy(*key).agg(*value_aggs, clash.alias(IS_CONFLICT)), key)
