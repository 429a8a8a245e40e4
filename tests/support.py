"""Helpers for building small extracts and for comparing results."""

import csv
import math
import os
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grantmill.sources.schemas import SCHEMAS

# Default column values for extract rows, unless a test overrides them.
COLUMN_DEFAULTS = {
    "agency": "a",
    "n_proj": 1,
    "familia": "appi",
    "ficheiro": "coletivos",
    "tipo": "FT",
    "loaded_at": datetime(2020, 1, 1),
}


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows to a single Parquet file using the table's schema."""
    schema = to_arrow_schema(SCHEMAS[table])
    rows = list(rows)
    assert all(row.keys() <= set(schema.names) for row in rows)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([COLUMN_DEFAULTS | row for row in rows], schema), path
    )


def write_extracts(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write a source directory with the given rows. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, ()))
    return str(folder)


def corrupt_files_preserving_metadata(*paths: Path) -> None:
    """Overwrite files with zeros, preserving size and timestamps so that only a read detects the corruption."""
    for path in paths:
        original_stat = path.stat()
        path.write_bytes(bytes(original_stat.st_size))
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def write_csv(
    path: Path, rows: list, encoding: str = "utf-8", line_end: str = "\n"
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding=encoding, newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(rows)


def run_sql(source_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with the extracts in `source_dir` registered as views."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(source_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small JVM-backed DataFrame via Arrow, so that using it starts no Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_nulls_first_key,
    )


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    # Sort by non-float columns first so that rounding errors cannot misalign the rows.
    names = sorted(
        actual.column_names,
        key=lambda name: "double" in str(actual.schema.field(name).type),
    )
    sorted_tables = (
        sorted(zip(*(table[name].to_pylist() for name in names)), key=_nulls_first_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_tables):
        mismatches = {
            name: (a, b)
            for name, a, b in zip(names, actual_row, expected_row)
            if a != b and not _is_close(a, b)
        }
        assert not mismatches, f"row {actual_row[:4]}: {mismatches}"


def _nulls_first_key(value):
    if isinstance(value, (tuple, list)):
        return (True, [_nulls_first_key(element) for element in value])
    return (value is not None, value)


def _is_close(found, wanted) -> bool:
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return found == wanted
