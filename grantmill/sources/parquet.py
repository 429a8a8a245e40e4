"""Parquet write helpers with the library's default options."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter

PARQUET_ENABLE_DICTIONARY = "parquet.enable.dictionary"


def parquet_writer(
    df: DataFrame,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrameWriter:
    """Return a writer that dictionary-encodes only string columns, unless the session configures dictionary encoding.

    On tables with hundreds of numeric columns, dictionary encoding accounts for a third of the write and read time.
    """
    writer = df.write
    if df.sparkSession.conf.get(PARQUET_ENABLE_DICTIONARY, None) is None:
        string_options = {
            f"{PARQUET_ENABLE_DICTIONARY}#{name}": True
            for name, dtype in df.dtypes
            if dtype == "string"
        }
        writer = writer.option(PARQUET_ENABLE_DICTIONARY, False).options(
            **string_options
        )
    return (
        writer.options(**(options or {})).format("parquet").partitionBy(*partition_by)
    )


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> None:
    """Write ``df`` as Parquet to ``path``, which must not already exist."""
    parquet_writer(df, partition_by, options).save(path)
