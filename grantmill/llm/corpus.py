"""Shared operator helpers for reading documents, materializing intermediate results and filtering by document key."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock
from urllib.parse import quote
from weakref import WeakKeyDictionary

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, struct

from grantmill.sources.scratch import (
    materialize,
    materialize_with_count,
    passing_scratch,
)

# The key includes the text hash so that a result for one text is not applied to another with the same doc_id.
DOC_KEY = ["doc_id", "text_hash"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_URI_PATTERN = re.compile(r"(\w+):(?://([^/]*))?(.*)", re.DOTALL)

# Per-session stack of the cleanup settings saved by open workspaces. The first entry is the original value.
_saved_settings: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_settings_lock = Lock()

# A row can be several megabytes, so the Parquet writer must check its buffer size more often than by default.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a source directory."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def select_texts(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and a non-null ``text``, followed by ``extra_columns``."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long").alias("doc_id"),
        F.hash(text).alias("text_hash"),
        text.alias("text"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in ``fold`` out of ``n_folds``, by the CRC-32 of its ``doc_id`` as a string."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def filter_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each document key in ``keys``."""
    deduplicated = (
        select_texts(docs, row=struct("*")).drop("text").dropDuplicates(DOC_KEY)
    )
    return deduplicated.join(keys.select(*DOC_KEY), DOC_KEY, "left_semi").select(
        "row.*"
    )


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path, for tasks that open files directly."""
    scheme, authority, path = _URI_PATTERN.fullmatch(uri).groups("")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"
    )


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter for use in tasks that lazily calls ``factory`` once per Python worker and caches the result.

    Spark keeps a broadcast value in a worker across tasks and evicts it when the worker runs other work. This is
    safe for a cache: if a worker is lost, its replacement rebuilds the value.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Clean up shuffle files as each intermediate result is materialized, and the intermediate results on exit.

    Yields a function that materializes the final result, the only data retained after exit. The session's original
    cleanup setting is restored when its last open workspace, across all threads, exits.
    """
    with _settings_lock:
        settings_stack = _saved_settings.setdefault(spark, [])
        settings_stack.append(spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with passing_scratch() as retain:
            yield lambda result: retain(store(result))
    finally:
        with _settings_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, settings_stack.pop())


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage, so that it survives executor loss, and read it back."""
    return materialize(df, LARGE_ROW_WRITE_OPTIONS)


def store_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame like ``store`` and also return its row count."""
    return materialize_with_count(df, LARGE_ROW_WRITE_OPTIONS)
