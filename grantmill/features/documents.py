"""Select the current expense review document for each project.

Each document is a full snapshot of the items and lines claimed so far, so the latest supersedes the rest.
Document numbers have the form ``x`` or ``x_y``. Agency "a" ranks closing reviews above interim reviews, then
orders by ``x`` numerically. Other agencies use only interim reviews, ordered lexicographically by ``x``, then ``y``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lpad, substring_index, when

from grantmill.features.line_joins import PROJECT_BUCKET_COLUMNS
from grantmill.operators.joins import semi_join, match
from grantmill.operators.keys import FINGERPRINT, fingerprint
from grantmill.operators.ordering import max_rows_per_group
from grantmill.vocabulary import (
    DEFAULT_AGENCY,
    CLOSING_FAMILY,
    INTERIM_FAMILY,
    PROJECT_KEY,
)

DOCUMENT_KEY = (*PROJECT_KEY, "familia", "n_doc")


def has_valid_document_number() -> Column:
    """Return whether ``n_doc`` is well formed, or null if it is null."""
    return col("n_doc").rlike(r"^[0-9]{1,9}(_[0-9]{1,9})?\z")


def major_version() -> Column:
    """Return the ``x`` part of the document number as a string."""
    return substring_index("n_doc", "_", 1)


def minor_version() -> Column:
    """Return the ``y`` part of the document number as a string, defaulting to "0"."""
    return when(
        col("n_doc").contains("_"), substring_index("n_doc", "_", -1)
    ).otherwise("0")


def version() -> Column:
    """Return the ``x`` part of the document number as a long."""
    return major_version().try_cast("long")


def lexicographic_sort_key() -> Column:
    """Return a string sort key that orders by ``x``, then ``y``. The space separator sorts before any digit."""
    return concat_ws(" ", major_version(), minor_version())


def precedence_key() -> Column:
    """Return a string sort key that is highest for a project's current document and null if it can never be current."""
    family = col("familia")
    family_priority = when(family == CLOSING_FAMILY, "1").when(
        family == INTERIM_FAMILY, "0"
    )
    default_agency_key = when(
        col("agency") == DEFAULT_AGENCY,
        concat(family_priority, lpad(major_version(), 9, "0")),
    )
    return when(
        has_valid_document_number(),
        default_agency_key.when(family == INTERIM_FAMILY, lexicographic_sort_key()),
    )


def get_current_documents(df: DataFrame) -> DataFrame:
    """Return the keys of the current documents in ``df``. Numbers are parsed once per document, not per row."""
    return max_rows_per_group(
        df.select(*DOCUMENT_KEY).distinct(), PROJECT_KEY, precedence_key()
    )


def filter_to_current_documents(df: DataFrame, *, in_place: bool = False) -> DataFrame:
    """Keep only rows of current documents. Set ``in_place`` to avoid a shuffle if ``df`` is partitioned by project."""
    if in_place:
        # Spark would push a semi join below the repartition, where it needs its own shuffle.
        return match(
            df,
            get_current_documents(df),
            DOCUMENT_KEY,
            bucketed_by=PROJECT_BUCKET_COLUMNS,
        )
    return semi_join(df, get_current_documents(df), DOCUMENT_KEY)


def get_current_rows(df: DataFrame, *, in_place: bool = False) -> DataFrame:
    """Return the rows of current documents, duplicates included, with ``n_doc`` as the version and no ``loaded_at``."""
    return (
        filter_to_current_documents(df, in_place=in_place)
        .withColumn("n_doc", version())
        .drop("loaded_at")
    )


def with_fingerprint(df: DataFrame) -> DataFrame:
    """Add a fingerprint of each row's content, to distinguish duplicates from conflicts without comparing every column."""
    if FINGERPRINT in df.columns:
        return df
    return df.withColumn(
        FINGERPRINT, fingerprint(sorted(set(df.columns) - {*DOCUMENT_KEY, "loaded_at"}))
    )
