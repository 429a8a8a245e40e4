"""Validate CSV files that have a header row, and read their column names and rows."""

import re
from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import batched
from urllib.parse import unquote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    first,
    format_string,
    isnull,
    lit,
    min_by,
    raise_error,
    size,
    transform,
    when,
)
from pyspark.sql.types import DataType

from grantmill.errors import ExtractSchemaError
from grantmill.functions.names import text_array
from grantmill.operators.joins import left_join, match, union_by_name
from grantmill.sources.csv_records import (
    MAX_RECORD_BYTES,
    cell_value,
    split_records,
    text_lines,
)
from grantmill.sources.locations import Location
from grantmill.sources.schemas import TEXT
from grantmill.sources.scratch import materialize
from grantmill.sources.versions import parse_partition_value

# Glob that selects CSV files in Spark's readers. Compressed files are not splittable, so each is read by one task.
CSV_GLOB = "*.[cC][sS][vV]{,.gz}"
EMPTY_FILE_REASON = "the file is empty"
HIDDEN_FILE_REASON = (
    "Spark does not open a file whose name, or whose folder's, starts with . or _"
)

_SNIFF_BYTES = 1 << 20
_COMPRESSED_SUFFIXES = (".bz2", ".deflate", ".gz", ".lz4", ".snappy", ".zst")
_FAILED_READ_PATTERN = re.compile(
    r"\[FAILED_READ_FILE[\w.]*] Encountered error while reading file (\S+)\.\s"
)


class CsvFiles:
    """The files found recursively under ``locations`` (directories or files), optionally filtered by a glob ``pattern``.

    Every record of every file is validated. The materialized ``files`` table has each file's ``place`` (the index of
    its location), ``path``, ``headings``, ``n_rows`` and ``problem`` (its first validation error, or null).

    An empty column name becomes ``unnamed``. Empty and duplicate names are suffixed with their 1-based position, as in
    ``name.3``. A blank line counts as a row only in a single-column file. All other rows must match the header length.

    ``problem`` is also set for files that cannot be opened or fully decompressed, and for hidden files that match
    ``pattern``. Without a pattern, hidden files are treated as marker files and skipped.
    """

    def __init__(
        self,
        locations: Sequence[Location],
        pattern: str | None = None,
        max_record_bytes: int = MAX_RECORD_BYTES,
    ):
        spark = locations[0].spark
        self.places = list(locations)
        line_seps = list(map(self.line_end, locations))
        scans = [
            spark.read.text(
                location.path,
                lineSep=line_sep,
                pathGlobFilter=pattern,
                recursiveFileLookup=True,
            )
            for location, line_sep in zip(locations, line_seps)
        ]
        visible = {
            _normalize_file_uri(uri): i
            for i, scan in enumerate(scans)
            for uri in scan.inputFiles()
        }
        hidden = {
            _normalize_file_uri(uri): i
            for i, loc in enumerate(locations)
            if pattern
            for uri in loc.hidden_files(pattern)
        }
        self._place_of = visible | hidden
        self._unopened = dict.fromkeys(
            hidden.keys() - visible.keys(), HIDDEN_FILE_REASON
        )
        self.n_files = len(self._place_of)
        self._lines = union_by_name(
            text_lines(scan, i, line_seps[i]) for i, scan in enumerate(scans)
        )
        self._max_record_bytes = max_record_bytes

    def line_end(self, location: Location) -> str:
        """Return the line separator for the files at ``location``."""
        return "\n"

    @cached_property
    def records(self) -> DataFrame:
        """The ``split_records`` output for all files that can be read in full.

        A scan fails at the first corrupt file. All files are then probed in batches, so that each additional corrupt
        file retries one batch rather than the whole scan.
        """
        try:
            return split_records(self._lines, self._max_record_bytes)
        except Py4JJavaError as error:
            self._set_aside(error)
        for batch in batched(
            self._place_of, self._lines.sparkSession.sparkContext.defaultParallelism
        ):
            self._try_reading(set(batch))
        return split_records(
            self._lines.where(~col("file").isin(*self._unopened)),
            self._max_record_bytes,
        )

    @cached_property
    def files(self) -> DataFrame:
        validation = _validate_files(self.records)
        uris = list(self._place_of)
        getters = {
            "place": self._place_of.get,
            "file": str,
            "path": unquote,
            "unopened": self._unopened.get,
        }
        listing = validation.sparkSession.createDataFrame(
            pa.table(
                {name: list(map(getter, uris)) for name, getter in getters.items()}
            ),
            "place int, file string, path string, unopened string",
        )
        error = coalesce(
            "unopened", when(isnull("n_rows"), EMPTY_FILE_REASON), "problem"
        )
        return materialize(
            left_join(listing, validation, ["file"])
            .withColumn("problem", error)
            .drop("unopened")
        )

    def rows(self, files_df: DataFrame) -> DataFrame:
        """Return each row's ``line`` and ``cells`` for the readable files in ``files_df``, joined to its metadata."""
        file_metadata = files_df.withColumn(
            "has_one_column", size("headings") == 1
        ).drop("headings")
        df = match(
            self.records.where("NOT is_header"), file_metadata, ["place", "file"]
        )
        return df.where("has_one_column OR NOT is_blank").drop(
            "is_header", "is_blank", "fault", "has_one_column"
        )

    def _try_reading(self, batch: set[str]) -> None:
        while remaining := batch - self._unopened.keys():
            try:
                self._lines.where(col("file").isin(remaining)).count()
                return
            except Py4JJavaError as error:
                self._set_aside(error)

    def _set_aside(self, error: Py4JJavaError) -> None:
        """Mark the file a scan failed on as unreadable. ``ignoreCorruptFiles`` would silently keep its first rows."""
        failure_match = _FAILED_READ_PATTERN.search(trace := str(error))
        if (
            not failure_match
            or (uri := _normalize_file_uri(failure_match[1])) in self._unopened
        ):
            raise error
        causes = re.findall(r"^Caused by: [\w.$]+: (.+)", trace, re.MULTILINE)
        self._unopened[uri] = ": ".join(
            ["the file cannot be read to its end", *causes[-1:]]
        )


class CsvFolders(CsvFiles):
    """Directories of CSV files in which every non-empty file must be readable. Column order may vary between files.

    If a directory's first uncompressed file has CR-only line endings, all of its files must have them.
    """

    def line_end(self, location: Location) -> str:
        uncompressed = (
            entry
            for entry in location.entries()
            if not entry.name.endswith(_COMPRESSED_SUFFIXES)
        )
        first_file = next(
            (entry for entry in uncompressed if not entry.is_folder()), None
        )
        sample = first_file.read_opening(_SNIFF_BYTES) if first_file else b""
        return "\r" if re.match(rb'(?:"[^"]*+"|[^"\r\n]++)*+\r(?!\n)', sample) else "\n"

    def headings(self, folder: Location) -> list[str]:
        """Return the distinct column names across all files in ``folder``."""
        return list(
            dict.fromkeys(
                name for header in self._headers[folder].values() for name in header
            )
        )

    def read(
        self,
        folder: Location,
        types: Mapping[str, DataType],
        optional: Sequence[str] = (),
    ) -> DataFrame:
        """Read the required columns in ``types``, followed by the ``optional`` columns as strings.

        A value that cannot be cast to its column's type fails the job with an error naming its file and line.
        """
        for path, header in self._headers[folder].items():
            if missing := [name for name in types if name not in header]:
                raise ExtractSchemaError(f"{path} lacks the columns {missing}")
        columns = {**types, **dict.fromkeys(optional, TEXT)}
        positions = transform(
            text_array(columns), lambda name: array_position("headings", name) - 1
        )
        folder_files = self.files.where(col("place") == self.places.index(folder))
        df = self.rows(
            folder_files.withColumn("positions", positions.cast("array<int>"))
        )
        cells = df.selectExpr(
            "path",
            "line",
            *(f"get(cells, positions[{i}]) AS _{i}" for i in range(len(columns))),
        )
        values = (
            _cast_or_raise(cell_value(col(f"_{i}")), dtype)
            for i, dtype in enumerate(columns.values())
        )
        return cells.select(*values).toDF(*columns)

    @cached_property
    def _headers(self) -> dict[Location, dict[str, list[str]]]:
        """Each directory's distinct headers, keyed by the path of the first file that has each one."""
        if (
            unreadable := self.files.where(col("problem") != EMPTY_FILE_REASON)
            .orderBy("path")
            .first()
        ):
            raise ExtractSchemaError(
                f"{unreadable.path} cannot be read: {unreadable.problem}"
            )
        headers = {folder: {} for folder in self.places}
        headers_df = (
            self.files.where("problem IS NULL")
            .groupBy("place", "headings")
            .agg(F.min("path").alias("path"))
        )
        for location_index, header, path in sorted(
            headers_df.collect(), key=lambda row: row.path
        ):
            headers[self.places[location_index]][path] = header
        return headers


def list_named_subfolders(folder: Location) -> list[tuple[str | None, Location]]:
    """Return a ``(partition value, location)`` pair for each subdirectory. An empty value is returned as None."""
    return [
        (parse_partition_value(child.name), child)
        for child in folder.children()
        if child.is_folder()
    ]


def list_agency_folders(
    folder: Location, agency: str | None = None
) -> dict[tuple[str, str], Location]:
    """Return the non-empty ``<agency>/<name>`` directories keyed by ``(agency, name)``, optionally for one agency."""
    return {
        (agency_name or "", name): subfolder
        for agency_name, agency_folder in list_named_subfolders(folder)
        for name, subfolder in list_named_subfolders(agency_folder)
        if agency in (None, agency_name or "") and any(subfolder.entries())
    }


def _normalize_file_uri(uri: str) -> str:
    """Convert the ``file:///`` form used in listings and errors to the ``file:/`` form used in scan metadata."""
    return re.sub(r"\A(\w+):///", r"\1:/", uri)


def _validate_files(records: DataFrame) -> DataFrame:
    """Return each file's column names, row count and first validation error.

    Records with the same shape are aggregated map-side, so only a few rows per file are shuffled.
    """
    header = when(col("is_header"), col("cells")).alias("header")
    shapes = records.groupBy(
        "file", "fault", "is_blank", size("cells").alias("n_cells"), header
    ).agg(F.min("line").alias("line"), count_if(~col("is_header")).alias("n_records"))
    with_header = shapes.withColumn(
        "headings",
        F.max(_deduplicate_headers(col("header"))).over(Window.partitionBy("file")),
    )
    n_columns = size("headings")
    is_row = ~col("is_blank") | (n_columns == 1)
    length_error = format_string(
        "the row has %d values, the header %d", "n_cells", n_columns
    )
    error = coalesce(
        "fault",
        when(
            size(array_distinct("headings")) < n_columns,
            "the headings cannot be told apart",
        ),
        when(is_row & (col("n_cells") != n_columns), length_error),
    )
    error_message = concat(lit("line "), "line", lit(": "), error)
    return with_header.groupBy("file").agg(
        first("headings").alias("headings"),
        F.sum(when(is_row, col("n_records"))).alias("n_rows"),
        min_by(error_message, when(error.isNotNull(), col("line"))).alias("problem"),
    )


def _deduplicate_headers(header: Column) -> Column:
    def deduplicate(names: Column) -> Column:
        def make_unique(name: Column, index: Column) -> Column:
            suffixed_name = concat_ws(".", coalesce(name, lit("unnamed")), index + 1)
            return when(array_position(names, name) > index, name).otherwise(
                suffixed_name
            )

        return transform(names, make_unique)

    return transform(array(transform(header, cell_value)), deduplicate)[0]


def _cast_or_raise(text: Column, dtype: DataType) -> Column:
    if dtype == TEXT:
        return text
    error_message = format_string(
        f"%s, line %d: '%s' is no {dtype.simpleString()}", "path", "line", text
    )
    return when(
        text.isNotNull(), coalesce(text.try_cast(dtype), raise_error(error_message))
    )
