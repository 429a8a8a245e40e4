"""Value audits: unparseable strings and columns too sparse to use."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    size,
    struct,
    when,
)

from grantmill.features import lookups
from grantmill.features.documents import has_valid_document_number
from grantmill.features.readability import AMOUNT_TEXT_COLUMN, find_unparseable_cells
from grantmill.features.supplied import COLUMNS_BY_ORIGIN
from grantmill.functions.dates import read_date
from grantmill.functions.numbers import read_amount
from grantmill.functions.tax_numbers import read_tax_number
from grantmill.operators.joins import left_join, with_match_flag, match, union_by_name
from grantmill.operators.nulls import is_sparse, count_nulls
from grantmill.plans.run import Run, RunOptions
from grantmill.sources.extracts import Extracts
from grantmill.sources.scratch import materialize
from grantmill.vocabulary import (
    ANNULMENT_COLUMNS,
    LINE_DATE_STRING_COLUMNS,
    PROJECT_KEY,
    TEXT_METRIC_COLUMNS,
)

TYPED_TEXT_COLUMNS = (*LINE_DATE_STRING_COLUMNS, AMOUNT_TEXT_COLUMN)


def unreadable_values(
    spark: SparkSession, source_dir: str, agency: str | None = None
) -> DataFrame:
    """List each distinct unparseable date or amount string with its frequency and whether a typo entry covers it."""
    extracts = Extracts(spark, source_dir, agency)
    tables = ("applications", "request_events", "invoice_lines")
    cells = union_by_name(
        find_unparseable_cells(extracts[table], PROJECT_KEY) for table in tables
    )
    value_counts = cells.groupBy("agency", "column_name", "raw_text").agg(
        count("*").alias("n_rows"), count_distinct("n_proj").alias("n_projects")
    )
    typos = lookups.entries(extracts["lookup_lists"], "typo").withColumnRenamed(
        "codigo", "raw_text"
    )
    return with_match_flag(value_counts, typos, ["raw_text"], "has_typo_entry").select(
        *value_counts.columns, "has_typo_entry"
    )


def typed_invoice_lines(invoice_lines: DataFrame) -> DataFrame:
    """Parse the string columns, keeping the originals in ``raw`` and listing failed columns in ``bad_columns``."""
    parsed = invoice_lines.withColumns(
        {
            "raw": struct("doc_nif", *TYPED_TEXT_COLUMNS),
            "doc_nif": read_tax_number(col("doc_nif")),
            **{name: read_date(col(name)) for name in LINE_DATE_STRING_COLUMNS},
            AMOUNT_TEXT_COLUMN: read_amount(col(AMOUNT_TEXT_COLUMN)),
        }
    )
    parse_failed = {
        name: col(name).isNull() & col(f"raw.{name}").isNotNull()
        for name in TYPED_TEXT_COLUMNS
    }
    parse_failed["n_doc"] = ~has_valid_document_number().eqNullSafe(True)
    failed_columns = array(
        *(when(parse_failed[name], name).otherwise("") for name in sorted(parse_failed))
    )
    return parsed.withColumn("bad_columns", array_remove(failed_columns, ""))


def load_typed_invoice_lines(
    spark: SparkSession, source_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Write parseable invoice rows to a typed table, quarantine the rest with their raw values, and return both."""
    with Run(spark, source_dir, **options) as run:
        parsed = typed_invoice_lines(run.extracts["invoice_lines"])
        is_invalid = size("bad_columns") > 0
        quarantine_future = run.meanwhile(
            run.store, "quarantined_invoice_lines", parsed.where(is_invalid)
        )
        valid_lines = run.store(
            "typed_invoice_lines", parsed.where(~is_invalid).drop("raw", "bad_columns")
        )
    all_lines = valid_lines.withColumn(
        "bad_columns", array().cast("array<string>")
    ).unionByName(quarantine_future.result().drop("raw"))
    return all_lines.select(
        *PROJECT_KEY,
        "familia",
        "n_doc",
        "n_linha",
        "doc_nif",
        *TYPED_TEXT_COLUMNS,
        "bad_columns",
    )


def sparse_column_screen(
    spark: SparkSession, source_dir: str, agency: str | None = None
) -> DataFrame:
    """For each supplied feature file, flag the columns dense enough to keep and count rows with no nulls in them."""
    supplied_features = Extracts(spark, source_dir, agency)["project_features"]
    file_key = ["agency", "origem"]
    feature_columns = [*ANNULMENT_COLUMNS, *TEXT_METRIC_COLUMNS]
    belongs_to_file = coalesce(
        *(
            when(col("origem") == origin, col("column_name").isin(*columns))
            for origin, columns in COLUMNS_BY_ORIGIN.items()
        )
    )
    column_stats = materialize(
        count_nulls(supplied_features, file_key, feature_columns)
        .where(belongs_to_file)
        .withColumn("is_kept", ~is_sparse())
    )
    dense_columns = column_stats.groupBy(*file_key).agg(
        collect_list(when(col("is_kept"), col("column_name"))).alias("kept")
    )

    null_columns = array(
        *(when(col(name).isNull(), name).otherwise("") for name in feature_columns)
    )
    null_patterns = supplied_features.groupBy(
        *file_key, null_columns.alias("gaps")
    ).count()
    complete_row_counts = (
        match(null_patterns, dense_columns, file_key)
        .groupBy(*file_key)
        .agg(
            F.sum(
                when(arrays_overlap("gaps", "kept"), 0).otherwise(col("count"))
            ).alias("rows_complete")
        )
    )
    return left_join(column_stats, complete_row_counts, file_key)
