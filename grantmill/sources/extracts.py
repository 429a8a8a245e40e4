"""Batch and streaming reads of the source tables in a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from grantmill.errors import ExtractSchemaError
from grantmill.functions.names import quoted
from grantmill.functions.numbers import finite
from grantmill.sources.kept_lists import CuratedLists
from grantmill.sources.locations import Location
from grantmill.sources.schemas import AGENCY_EXTRACTS, SCHEMAS
from grantmill.sources.stored_table import StoredTable

DEFAULT_BYTES_PER_BATCH = 8 << 30


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null on input, so that missing values have a single representation."""
    float_columns = {
        name: dtype for name, dtype in df.dtypes if dtype in ("float", "double")
    }
    return df.withColumns(
        {
            name: finite(col(quoted(name))).cast(dtype)
            for name, dtype in float_columns.items()
        }
    )


class Extracts:
    """A directory of source tables, optionally filtered to one agency.

    A table is either Parquet data at ``<table>.parquet`` or the output of CSV ingestion at ``<table>``.
    The agencies' manually curated ``lists``, if any, are read from ``lists_dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        agency: str | None = None,
        lists_dir: str | None = None,
    ):
        self.spark = spark
        self.folder = Location(spark, str(folder))
        self.agency = agency
        self.lists = CuratedLists(
            Location(spark, str(lists_dir)) if lists_dir else None, agency
        )

    def __getitem__(self, table: str) -> DataFrame:
        if self._parquet(table).exists():
            df = self.spark.read.schema(SCHEMAS[table]).parquet(
                self._parquet(table).path
            )
        elif self._ingested(table).exists():
            df = self._ingested(table).read().select(*SCHEMAS[table].names)
        else:
            raise ExtractSchemaError(f"{self.folder.path} has no table {table}")
        return self._tidy(df, table)

    def __contains__(self, table: str) -> bool:
        return self._parquet(table).exists() or self._ingested(table).exists()

    def location(self, table: str) -> Location:
        """Return the file or root directory that contains a table's data."""
        return (
            self._ingested(table).folder
            if self.is_ingested(table)
            else self._parquet(table)
        )

    def is_ingested(self, table: str) -> bool:
        return not self._parquet(table).exists() and self._ingested(table).exists()

    def agency_tables(self) -> list[str]:
        """Return the names of the agency extracts present in the directory."""
        return [name for name in AGENCY_EXTRACTS if name in self]

    def all_tables(self) -> list[str]:
        """Return the names of all tables in the directory, including those without a declared schema."""
        names = {entry.name.removesuffix(".parquet") for entry in self.folder.entries()}
        return sorted(name for name in names if name in self)

    def as_found(self, table: str) -> DataFrame:
        """Read all rows of any table, using the schema of its files rather than a declared one."""
        source = self._parquet(table)
        df = (
            self.spark.read.parquet(source.path, mergeSchema=True)
            if source.exists()
            else self._ingested(table).read()
        )
        return nullify_non_finite(df)

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream a table's Parquet files as they arrive, in micro-batches of bounded size."""
        reader = self.spark.readStream.schema(SCHEMAS[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", DEFAULT_BYTES_PER_BATCH)
        source = self._parquet(table)
        if not source.exists():
            raise ExtractSchemaError(
                f"{self.folder.path} has no Parquet files of {table} to follow"
            )
        if not source.is_folder():
            # The file stream source accepts only directories and globs, so match a single file with a glob.
            source = self.folder / f"{{{source.name}}}"
        return self._tidy(reader.parquet(source.path), table)

    def _parquet(self, table: str) -> Location:
        return self.folder / f"{table}.parquet"

    def _ingested(self, table: str) -> StoredTable:
        return StoredTable(self.folder / table)

    def _tidy(self, df: DataFrame, table: str) -> DataFrame:
        if self.agency is not None and table in AGENCY_EXTRACTS:
            df = df.where(col("agency") == self.agency)
        return nullify_non_finite(df)
