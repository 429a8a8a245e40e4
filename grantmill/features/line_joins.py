"""Bucket-aware joins that add columns to wide invoice line tables without shuffling them.

All line-level stages share the same bucketing. A lookup by project, request or company runs on just the
columns it needs, and only its result is shuffled to the line's bucket.

Tables are bucketed by project unless that would cause skew. Project-level values are then shuffled once and
compress well on disk. Otherwise the line number is added to the bucket key, which spreads each project across buckets.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from grantmill.operators.joins import left_join
from grantmill.vocabulary import LINE_KEY

# Agency is the partition directory that holds a stage's buckets, so it cannot also be a bucket column.
LINE_BUCKET_COLUMNS = ("n_proj", "n_linha")
PROJECT_BUCKET_COLUMNS = ("n_proj",)


def join_within_project(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], *, null_safe: bool = False
) -> DataFrame:
    """Left join on a key that includes the project. A side that is bucketed by project is not shuffled."""
    return left_join(
        df, lookup, on, null_safe=null_safe, bucketed_by=PROJECT_BUCKET_COLUMNS
    )


def join_on_line_key(lines: DataFrame, other: DataFrame) -> DataFrame:
    """Left join ``other``, which must have at most one row per line. A bucketed side is not shuffled.

    By default Spark only uses bucketing if the bucket columns cover all equi-join keys, so the agency is matched
    with a range predicate, evaluated on the few rows that share a project and line number.
    """
    key_aliases = {name: f"_other_{name}" for name in LINE_KEY}
    bucket_conditions = [
        col(name) == col(key_aliases[name]) for name in LINE_BUCKET_COLUMNS
    ]
    agency_condition = col(key_aliases["agency"]).between(col("agency"), col("agency"))
    return lines.join(
        other.withColumnsRenamed(key_aliases),
        [*bucket_conditions, agency_condition],
        "left",
    ).drop(*key_aliases.values())


def with_lookup_columns(
    lines: DataFrame,
    columns: Iterable[str],
    lookup_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``lookup_fn`` to a projection of the line key and ``columns``, then join the new columns back."""
    columns = [name for name in columns if name not in LINE_KEY]
    return join_on_line_key(
        lines, lookup_fn(lines.select(*LINE_KEY, *columns)).drop(*columns)
    )


def changed(
    lines: DataFrame,
    columns: Iterable[str],
    transform_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Replace ``columns`` with the result of applying ``transform_fn`` to a projection of the line key and ``columns``."""
    columns = [name for name in dict.fromkeys(columns) if name not in LINE_KEY]
    return join_on_line_key(
        lines.drop(*columns), transform_fn(lines.select(*LINE_KEY, *columns))
    )
