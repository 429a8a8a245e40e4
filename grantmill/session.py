"""Spark session configuration and helpers for running Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from functools import partial
from threading import Lock
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results; they only make wide tables cheaper to plan and write.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
REQUIRE_ALL_CLUSTER_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"

# Settings needed by jobs that write wide stages, regardless of how the session was created.
JOB_SETTINGS = {
    # Allow a bucketed join whenever the join key includes the bucket columns.
    REQUIRE_ALL_CLUSTER_KEYS: "false",
    # Avoid sorting and spilling all rows just to write them to a few partition directories.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "parquet.block.size": str(32 << 20),
    # The JVM does not JIT-compile methods above this bytecode size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Without this, every stage's shuffle files stay on disk until the driver runs garbage collection.
    SHUFFLE_CLEANUP: "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Lower levels miss many of the values repeated across a project's lines; higher levels take twice as long.
    "parquet.compression.codec.zstd.level": "3",
    # Offset the higher compression ratio so that large tables do not appear small enough to broadcast.
    "spark.sql.sources.fileCompressionFactor": "1.5",
}

# Per session and setting: the original value, followed by the override of each active ``configured`` block.
_values: WeakKeyDictionary[SparkSession, dict[str, dict[object, str | None]]] = (
    WeakKeyDictionary()
)
_settings_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("grantmill").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Contexts in different threads may exit in any order."""
    token = object()
    with _settings_lock:
        value_stacks = _values.setdefault(spark, {})
        for name, value in settings.items():
            value_stacks.setdefault(name, {None: spark.conf.get(name, None)})[
                token
            ] = value
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            for name in settings:
                del value_stacks[name][token]
                *earlier, latest = value_stacks[name].values()
                if not earlier:
                    del value_stacks[name]
                if latest is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, latest)


def job_settings(
    spark: SparkSession, extra_settings: Mapping[str, str] | None = None
) -> AbstractContextManager[None]:
    """Temporarily apply ``JOB_SETTINGS`` and ``extra_settings``, keeping any value already set on the session."""
    settings = {**JOB_SETTINGS, **(extra_settings or {})}
    return configured(
        spark, {name: spark.conf.get(name, value) for name, value in settings.items()}
    )


def retain_shuffle_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily disable shuffle cleanup for Spark ML estimators, which read a query's shuffle files after it finishes."""
    return configured(spark, {SHUFFLE_CLEANUP: "false"})


def submit(spark: SparkSession, pool: Executor, task: Callable[[], Any]) -> Future:
    """Submit ``task`` to ``pool``, propagating the caller's job group, tags and scratch space."""
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(task))


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor() as pool:
        futures = [submit(spark, pool, task) for task in tasks]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Any], Any], items: Iterable
) -> dict:
    """Run ``action`` on all items concurrently and return a mapping from each item to its result."""
    items = list(items)
    return dict(
        zip(items, run_concurrently(spark, *(partial(action, item) for item in items)))
    )
