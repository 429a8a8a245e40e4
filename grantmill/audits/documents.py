"""Review document audits: discrepancies masked by selecting only the current document."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    count_distinct,
    count_if,
    expr,
    lit,
    max_by,
    size,
    struct,
    when,
)

from grantmill.features.documents import (
    DOCUMENT_KEY,
    get_current_documents,
    has_valid_document_number,
    major_version,
    minor_version,
    lexicographic_sort_key,
    version,
)
from grantmill.features.lines import kept_lines
from grantmill.operators.joins import semi_join, match, union_by_name
from grantmill.sources.extracts import Extracts
from grantmill.sources.scratch import materialize
from grantmill.vocabulary import (
    DEFAULT_AGENCY,
    CLOSING_FAMILY,
    INTERIM_FAMILY,
    LINE_KEY,
    PROJECT_KEY,
)

DOCUMENT_PARTS = {
    "header_doc": "expense_reviews",
    "items_doc": "investment_lines",
    "lines_doc": "invoice_lines",
}

# Columns compared between two reviews of a line, mapped to their output names.
COMPARED_COLUMNS = {
    "nif_fornecedor": "supplier",
    "desp_eleg": "desp_eleg",
    "an_eleg_v": "an_eleg_v",
}


def document_disagreements(
    spark: SparkSession, source_dir: str, agency: str | None = None
) -> DataFrame:
    """Find projects whose header, items and lines do not share the same current document.

    Their lines either lack the approved investment or their classes, or get them from a different review. Documents
    are labeled ``familia/version``; agencies other than ``a`` use a major and minor version, e.g. ``appi/3_1``.
    """
    extracts = Extracts(spark, source_dir, agency)
    version_label = when(
        col("agency") == DEFAULT_AGENCY, version().cast("string")
    ).otherwise(concat_ws("_", major_version(), minor_version()))
    document_label = concat_ws("/", "familia", version_label).alias("document")
    current_documents = union_by_name(
        get_current_documents(extracts[table]).select(
            *PROJECT_KEY, lit(column).alias("part"), document_label
        )
        for column, table in DOCUMENT_PARTS.items()
    )
    pivoted = (
        current_documents.groupBy(*PROJECT_KEY)
        .pivot("part", list(DOCUMENT_PARTS))
        .agg(F.max("document"))
    )
    return pivoted.where(size(array_distinct(array(*DOCUMENT_PARTS))) > 1)


def version_order_audit(
    spark: SparkSession, source_dir: str, agency: str | None = None
) -> DataFrame:
    """Find projects where lexicographic ordering ("9" after "10") selects the wrong document, and count lost lines."""
    interim_lines = Extracts(spark, source_dir, agency)["invoice_lines"].where(
        (col("agency") != DEFAULT_AGENCY)
        & (col("familia") == INTERIM_FAMILY)
        & has_valid_document_number()
    )
    numeric_sort_key = array(version(), minor_version().try_cast("long"))
    documents = (
        interim_lines.select(*DOCUMENT_KEY)
        .distinct()
        .withColumns(
            {"as_text": lexicographic_sort_key(), "as_numbers": numeric_sort_key}
        )
    )
    latest_versions = documents.groupBy(*PROJECT_KEY).agg(
        F.max("as_text").alias("greatest_text"),
        max_by("as_numbers", "as_text").alias("text_choice"),
        F.max("as_numbers").alias("numeric_choice"),
    )
    mismatches = latest_versions.where(col("text_choice") != col("numeric_choice"))
    version_labels = [
        expr(f"array_join({ordering}_choice, '_') AS {ordering}_doc")
        for ordering in ("text", "numeric")
    ]
    lines = (
        match(interim_lines, mismatches, PROJECT_KEY)
        .groupBy(*LINE_KEY, *version_labels)
        .agg(
            F.max(lexicographic_sort_key() == col("greatest_text")).alias("by_text"),
            F.max(numeric_sort_key == col("numeric_choice")).alias("by_number"),
        )
    )
    has_line_number = col("n_linha").isNotNull()
    in_text_doc = col("by_text")
    in_numeric_doc = col("by_number")
    return lines.groupBy(*PROJECT_KEY, "text_doc", "numeric_doc").agg(
        count_if(has_line_number & in_text_doc).alias("text_lines"),
        count_if(has_line_number & in_numeric_doc).alias("numeric_lines"),
        count_if(has_line_number & in_numeric_doc & ~in_text_doc).alias("lost_lines"),
    )


def closing_review_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return lines added, removed or changed between the latest interim and closing reviews for agency ``a``."""
    invoice_lines = Extracts(spark, source_dir, DEFAULT_AGENCY)["invoice_lines"]
    family = col("familia")
    family_by_side = {"old": INTERIM_FAMILY, "new": CLOSING_FAMILY}
    lines = materialize(
        union_by_name(
            kept_lines(invoice_lines.where(family == name)).rows
            for name in family_by_side.values()
        ).select(*LINE_KEY, family, *COMPARED_COLUMNS)
    )
    projects_with_both_reviews = (
        lines.groupBy(*PROJECT_KEY)
        .agg(count_distinct("familia").alias("n"))
        .where("n = 2")
    )
    paired_lines = (
        semi_join(lines, projects_with_both_reviews, PROJECT_KEY)
        .groupBy(*LINE_KEY)
        .agg(
            *(
                F.max(when(family == name, struct(*COMPARED_COLUMNS))).alias(side)
                for side, name in family_by_side.items()
            )
        )
    )
    old, new = col("old"), col("new")
    return paired_lines.where(~old.eqNullSafe(new)).select(
        *LINE_KEY,
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change_kind"),
        *(
            col(f"{side}.{column}").alias(f"{side}_{name}")
            for column, name in COMPARED_COLUMNS.items()
            for side in family_by_side
        ),
    )
