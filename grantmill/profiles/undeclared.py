"""Exploratory profiles of extracts that have no declared schema yet."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    get,
    inline,
    lit,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)

from grantmill.errors import ExtractSchemaError
from grantmill.functions.decimals import NULL_TEXTS
from grantmill.operators.joins import match, union_by_name
from grantmill.operators.profiling import profile, typed_counts, whole_table_counts
from grantmill.plans.run import Run
from grantmill.profiles.dictionary import (
    PROFILED_EXTRACT,
    PROFILED_TABLE,
    SUMMARY_COLUMNS,
    add_entries,
    table_profiles,
)
from grantmill.sources.csv_files import CSV_GLOB, CsvFiles
from grantmill.sources.csv_records import cell_value
from grantmill.sources.locations import Location
from grantmill.sources.scratch import materialize
from grantmill.sources.stored_table import StoredTable
from grantmill.sources.versions import parse_partition_values

log = logging.getLogger(__name__)

# Placeholder agency in the data dictionary for tables that are profiled as a whole.
WHOLE_TABLE = "*"


def unreadable_files(output_folder: Location) -> StoredTable:
    """Return the report of files skipped by the last CSV profiling run, with their table, ``path`` and ``reason``."""
    return StoredTable(output_folder / "unreadable_files")


def profile_csv_extracts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    docs_dir: str | None = None,
) -> DataFrame:
    """Profile a single CSV file, or every one in a directory tree, and add the results to the stored data dictionary.

    Files can be at any depth under ``<agency>/<table>``. A file above that level is treated as a table named after the
    file, with agency ``*`` if it is at the root. A table's files with the same headers, in any order, form one extract,
    whose ``header_names`` are those headers sorted by code point. An extract with no rows produces no entries.

    Empty cells, ``nan`` and ``<NA>`` are read as null. A column is inferred as ``number`` and counted by exact value if
    all its non-null cells are finite decimals without spaces or leading zeros; otherwise it is ``text``, counted verbatim.

    Unreadable files are skipped entirely: malformed files, corrupt archives, and files that Spark ignores because a
    name starts with ``.`` or ``_``. Each is reported with the reason, and its name is returned with the entries of
    its table. Column descriptions come from ``field_docs`` in the source directory ``docs_dir``.
    """
    root = Location(spark, str(source_dir))
    if not root.exists():
        raise ExtractSchemaError(f"{source_dir} does not exist")
    csv_source = CsvFiles([root], CSV_GLOB if root.is_folder() else None)
    if not csv_source.n_files:
        raise ExtractSchemaError(f"{source_dir} holds no CSV file")
    path_parts = split(_relative_path(root), "/")
    stem = regexp_replace(_file_name(), r"(?i)\.csv(\.gz)?\z", "")
    agency = when(
        size(path_parts) > 1, parse_partition_values(path_parts[0])
    ).otherwise(WHOLE_TABLE)
    table_name = when(
        size(path_parts) > 2, parse_partition_values(path_parts[1])
    ).otherwise(stem)
    with Run(spark, docs_dir or source_dir, output_dir, dense=False) as run:
        files = csv_source.files.withColumns(
            {"agency": agency, "table_name": table_name}
        )
        report_future = run.meanwhile(_report_unreadable, run, files)
        entries = add_entries(
            run, _profile_csv_files(csv_source, files.where("n_rows > 0"))
        )
    skipped_files = (
        report_future.result()
        .groupBy(*PROFILED_TABLE)
        .agg(sort_array(collect_list(_file_name())).alias("names"))
    )
    return entries.join(skipped_files, list(PROFILED_TABLE), "left").select(
        *PROFILED_EXTRACT,
        *SUMMARY_COLUMNS,
        coalesce("names", array()).alias("unreadable_files"),
    )


def profile_folder(
    spark: SparkSession,
    source_dir: str,
    tables: Sequence[str] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Profile all tables in a directory, or only ``tables``, and add the results to the stored data dictionary.

    Table names and schemas are inferred from the files. In addition to Parquet tables, each CSV file at any depth is a
    table, named by its relative path and parsed as in ``profile_csv_extracts``. Struct fields get their own entries.
    Each table is profiled as a whole. For an empty table, counts are 0 and percentages are null.
    """
    with Run(spark, source_dir, output_dir, dense=False) as run:
        root = run.extracts.folder
        available_tables = run.extracts.all_tables()
        agency = lit(WHOLE_TABLE)
        parquet_tables = [
            name for name in available_tables if tables is None or name in tables
        ]
        missing_tables, profiles = set(tables or ()) - set(available_tables), []
        if (
            (tables is None or missing_tables)
            and root.exists()
            and (csv_source := CsvFiles([root], CSV_GLOB)).n_files
        ):
            files = csv_source.files.withColumns(
                {"agency": agency, "table_name": _relative_path(root)}
            )
            if missing_tables:
                files = files.where(col("table_name").isin(missing_tables))
                missing_tables -= {
                    name for (name,) in files.select("table_name").collect()
                }
            run.meanwhile(_report_unreadable, run, files)
            profiles.append(_profile_csv_files(csv_source, files))
        if missing_tables or not (parquet_tables or profiles):
            raise ExtractSchemaError(
                f"{source_dir} has no table {' and no '.join(sorted(missing_tables)) or 'at all'}"
            )
        if parquet_tables:
            counts = {
                name: whole_table_counts(run.extracts.as_found(name))
                for name in parquet_tables
            }
            profiles.append(
                table_profiles(
                    {
                        name: df.withColumn("agency", agency)
                        for name, df in counts.items()
                    }
                )
            )
        return add_entries(run, union_by_name(profiles)).select(
            "table_name", *SUMMARY_COLUMNS
        )


def _profile_csv_files(csv_source: CsvFiles, files: DataFrame) -> DataFrame:
    """Profile every extract in the readable ``files`` in a single query plan, regardless of how many there are.

    Cells are counted by a hashed surrogate key instead of the long extract and column names, so that files are
    aggregated in a single shuffle regardless of their header order.
    """
    readable = files.where("problem IS NULL").withColumn(
        "header_names", array_join(sort_array("headings"), ",")
    )
    keyed_files = readable.withColumn("extract", xxhash64(*PROFILED_EXTRACT))
    keyed_files = keyed_files.withColumn(
        "columns", transform("headings", lambda name: xxhash64("extract", name))
    )
    headers = keyed_files.select("extract", inline(arrays_zip("columns", "headings")))
    column_lookup = materialize(
        headers.toDF("extract", "column", "column_name").distinct()
    )

    rows = csv_source.rows(keyed_files.select("place", "file", "headings", "columns"))
    cells = rows.select("columns", posexplode("cells").alias("position", "cell"))
    is_null = col("cell").isin(*NULL_TEXTS, *(f'"{text}"' for text in NULL_TEXTS))
    value = when(~is_null, cell_value(col("cell"))).alias("value_text")
    counts = cells.groupBy(get("columns", "position").alias("column"), value).agg(
        count("*").alias("n_rows")
    )
    named_counts = match(counts, column_lookup, ["column"])
    text_counts = named_counts.unionByName(
        column_lookup.withColumn("n_rows", lit(0)), allowMissingColumns=True
    ).drop("column")

    profiles = profile(
        materialize(typed_counts(materialize(text_counts), ["extract"])), ["extract"]
    )
    return match(
        keyed_files.select("extract", *PROFILED_EXTRACT).distinct(),
        profiles,
        ["extract"],
    ).drop("extract")


def _report_unreadable(run: Run, files: DataFrame) -> DataFrame:
    unreadable = files.where("problem IS NOT NULL").selectExpr(
        *PROFILED_TABLE, "path", "problem AS reason"
    )
    table = unreadable_files(run.root)
    report = table.replace(unreadable)
    if example := report.first():
        log.warning(
            "left out %s (%s); %s lists all such files",
            example.path,
            example.reason,
            table.folder.path,
        )
    return report


def _relative_path(root: Location) -> Column:
    if not root.is_folder():
        return _file_name()
    return substr("path", lit(len(root.qualified_path().rstrip("/")) + 2))


def _file_name() -> Column:
    return substring_index("path", "/", -1)
