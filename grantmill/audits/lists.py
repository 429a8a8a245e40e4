"""Audits of the manually maintained lookup lists: missing and stale entries."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from grantmill.features import lookups
from grantmill.features.applications import get_main_activity_codes, find_unmapped_codes
from grantmill.features.documents import DOCUMENT_KEY
from grantmill.features.lines import kept_lines
from grantmill.operators.joins import left_join, semi_join
from grantmill.plans.run import Run, RunOptions
from grantmill.sources.extracts import Extracts
from grantmill.sources.scratch import materialize
from grantmill.vocabulary import LINE_KEY, PATCHABLE_DATE_COLUMNS, PROJECT_KEY


def unmapped_activity_codes(
    spark: SparkSession, source_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Report unmapped main activity codes and the affected projects. An empty result means the mapping is complete."""
    with Run(spark, source_dir, **options) as run:
        codes = get_main_activity_codes(
            run.extracts["application_details"], run.extracts["lookup_lists"]
        )
        unmapped = run.store(
            "reports/unmapped_activity_codes", find_unmapped_codes(codes)
        )
        run.stop_on("unmapped_activity_codes", unmapped)
        return unmapped


def main_activity_ties(
    spark: SparkSession, source_dir: str, agency: str | None = None
) -> DataFrame:
    """Count projects by number of equally weighted main activity groups, showing how often the tie-breaker applies."""
    extracts = Extracts(spark, source_dir, agency)
    codes = get_main_activity_codes(
        extracts["application_details"], extracts["lookup_lists"]
    )
    groups_per_project = (
        codes.groupBy(*PROJECT_KEY)
        .agg(count_distinct("grupo").alias("n_groups"))
        .where("n_groups > 0")
    )
    tie_counts = groups_per_project.groupBy("agency", "n_groups").agg(
        count("*").alias("n_projects")
    )
    total_projects = F.sum("n_projects").over(Window.partitionBy("agency"))
    return tie_counts.withColumn(
        "pct_projects", col("n_projects") * 100 / total_projects
    )


def cell_patch_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each manual cell patch as invalid, overridden, no_line, unchanged or applied."""
    extracts = Extracts(spark, source_dir)
    cell_key = [*lookups.PATCH_KEY, "codigo"]
    patches = lookups.entries(extracts["lookup_lists"], "patch")
    latest_entries = patches.groupBy(*cell_key).agg(
        F.max("entry_no").alias("last_entry")
    )

    lines = kept_lines(
        _get_patch_relevant_rows(extracts["invoice_lines"], patches)
    ).rows
    cells = lines.unpivot(
        list(lookups.PATCH_KEY), list(PATCHABLE_DATE_COLUMNS), "codigo", "old_text"
    )
    joined = left_join(
        left_join(patches, latest_entries, cell_key),
        cells.withColumn("has_line", lit(True)),
        cell_key,
    )
    outcome = (
        when(
            col("last_entry").isNull() | ~col("codigo").isin(*PATCHABLE_DATE_COLUMNS),
            "invalid",
        )
        .when(col("entry_no") < col("last_entry"), "overridden")
        .when(col("has_line").isNull(), "no_line")
        .when(col("old_text").eqNullSafe(col("texto")), "unchanged")
        .otherwise("applied")
    )
    return joined.withColumn("outcome", outcome).select(
        "entry_no",
        "outcome",
        when(col("outcome").isin("unchanged", "applied"), col("old_text")).alias(
            "old_text"
        ),
        col("texto").alias("new_text"),
    )


def _get_patch_relevant_rows(invoice_lines: DataFrame, patches: DataFrame) -> DataFrame:
    """Return the patched lines' rows and their projects' document keys, which determine whether the lines are kept."""
    patched_rows = semi_join(invoice_lines, patches, LINE_KEY).drop("loaded_at")
    documents = semi_join(invoice_lines, patches, PROJECT_KEY).select(*DOCUMENT_KEY)
    return materialize(
        patched_rows.distinct().unionByName(
            documents.distinct(), allowMissingColumns=True
        )
    )
