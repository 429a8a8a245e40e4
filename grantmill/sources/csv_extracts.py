"""Ingest the agencies' CSV extracts into stored source tables.

Extracts are located in ``<agency>/<table>``, one level deeper for tables delivered as several files, and shared
lists in ``<list>``. Directories may be named ``appi`` or ``familia=appi``. Each file must contain the required
columns, in any order, and may contain others. Files may be of any size and may contain multiline values.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, when

from grantmill.errors import ExtractSchemaError
from grantmill.operators.joins import union_by_name
from grantmill.operators.profiling import value_counts
from grantmill.session import map_concurrently, job_settings
from grantmill.sources.csv_files import CsvFolders, list_named_subfolders
from grantmill.sources.extracts import nullify_non_finite
from grantmill.sources.locations import Location
from grantmill.sources.schemas import AGENCY_EXTRACTS, SCHEMAS, SHARED_LISTS
from grantmill.sources.scratch import resolve_output_folder, passing_scratch
from grantmill.sources.stored_table import StoredTable
from grantmill.vocabulary import AGENCY_KEY, DEFAULT_AGENCY

# The partition column, whose value names the subdirectory, for tables delivered as several files.
TOPIC_COLUMNS = {
    "application_details": "topico",
    "expense_reviews": "familia",
    "investment_lines": "familia",
    "invoice_lines": "familia",
    "company_accounts": "ficheiro",
    "project_features": "origem",
}

# Header names that agencies other than the default agency use in place of the schema's column name.
HEADER_ALIASES = {"request_events": {"n_doc": "n_doc_a"}}


@dataclass(frozen=True)
class CsvExtract:
    """A directory of CSV files, with the constant column values derived from its path."""

    table: str
    folder: Location
    constants: Mapping[str, str | None]

    def read(self, reader: CsvFolders) -> DataFrame:
        """Read the extract with the table's declared schema. Raises if a header is missing a required column."""
        schema = SCHEMAS[self.table]
        aliases = (
            {}
            if self.constants.get("agency") == DEFAULT_AGENCY
            else HEADER_ALIASES.get(self.table, {})
        )
        fields = {
            aliases.get(field.name, field.name): field
            for field in schema
            if field.name not in self.constants
        }
        df = (
            reader.read(
                self.folder,
                {source_name: field.dataType for source_name, field in fields.items()},
            )
            .selectExpr(
                *(
                    f"{source_name} AS {field.name}"
                    for source_name, field in fields.items()
                )
            )
            .withColumns(
                {
                    name: lit(value).cast("string")
                    for name, value in self.constants.items()
                }
            )
        )
        return df.select(*schema.names)


def find_extracts(folder: Location, agency: str | None = None) -> Iterator[CsvExtract]:
    """Find the non-empty extract directories of known tables under ``folder``, optionally for a single agency."""
    return (
        extract
        for extract in _find_extract_folders(folder, agency)
        if any(extract.folder.entries())
    )


def _find_extract_folders(folder: Location, agency: str | None) -> Iterator[CsvExtract]:
    for name, subfolder in list_named_subfolders(folder):
        if name in SHARED_LISTS:
            yield CsvExtract(name, subfolder, {})
        elif agency in (None, name or ""):
            yield from _find_agency_extracts(name or "", subfolder)


def _find_agency_extracts(agency: str, folder: Location) -> Iterator[CsvExtract]:
    for table, table_folder in list_named_subfolders(folder):
        if table in TOPIC_COLUMNS:
            for topic, topic_folder in list_named_subfolders(table_folder):
                yield CsvExtract(
                    table, topic_folder, {"agency": agency, TOPIC_COLUMNS[table]: topic}
                )
        elif table in AGENCY_EXTRACTS:
            yield CsvExtract(table, table_folder, {"agency": agency})


def ingest_csv_extracts(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    agency: str | None = None,
) -> DataFrame:
    """Ingest every extract under ``csv_dir``, so that ``output_dir`` can be used as a source directory.

    No rows are dropped; only empty strings, NaN and infinities become null. Returns control totals for the stored
    agency tables (row, null, distinct and character counts per column), for reconciliation with the sender's.
    """
    extracts_by_table = defaultdict(list)
    for extract in find_extracts(Location(spark, str(csv_dir)), agency):
        extracts_by_table[extract.table].append(extract)
    if not extracts_by_table.keys() & AGENCY_EXTRACTS.keys():
        raise ExtractSchemaError(f"{csv_dir} holds no agency's extracts")
    destination = resolve_output_folder(spark, output_dir)

    def write_table(table: str) -> DataFrame:
        df = nullify_non_finite(tables[table])
        if table in SHARED_LISTS:
            return StoredTable(destination / table).replace(df)
        return StoredTable(destination / table, agency).replace(df, AGENCY_KEY)

    with job_settings(spark), passing_scratch():
        # Validate all files before writing any table.
        tables = map_concurrently(
            spark,
            lambda table: _read_table(extracts_by_table[table]),
            extracts_by_table,
        )
        stored_tables = map_concurrently(spark, write_table, tables)
    return _control_totals(
        {table: df for table, df in stored_tables.items() if table in AGENCY_EXTRACTS}
    )


def _read_table(extracts: Sequence[CsvExtract]) -> DataFrame:
    reader = CsvFolders([extract.folder for extract in extracts])
    return union_by_name(extract.read(reader) for extract in extracts)


def _control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    counts = union_by_name(
        value_counts(df, AGENCY_KEY).withColumn("table_name", lit(name))
        for name, df in tables.items()
    )
    text = col("value_text")
    n_rows = col("n_rows")
    return counts.groupBy("agency", "table_name", "column_name").agg(
        F.sum(n_rows).alias("n_rows"),
        F.sum(when(text.isNull(), n_rows).otherwise(0)).alias("n_null"),
        count(text).alias("n_distinct"),
        F.sum(
            when(col("data_type") == "string", n_rows * coalesce(length(text), lit(0)))
        ).alias("n_chars"),
    )
