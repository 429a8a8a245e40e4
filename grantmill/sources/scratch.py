"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from grantmill.errors import GrantmillError
from grantmill.sources.locations import Location
from grantmill.sources.parquet import write_parquet

_scoped_folders: ContextVar[list["ScratchFolder"]] = ContextVar("passing_folders")
_folder_by_dataframe: WeakKeyDictionary[DataFrame, "ScratchFolder"] = (
    WeakKeyDictionary()
)


class ScratchFolder(Location):
    """A temporary folder created by this application. The library never deletes any other kind of folder."""

    @classmethod
    def create(cls, location: Location) -> "ScratchFolder":
        fs, path = location.hadoop()
        if fs.exists(path) or not fs.mkdirs(path):
            raise OSError(f"could not create a new folder at {location.path}")
        fs.deleteOnExit(path)
        return cls(location.spark, location.path)

    def remove(self) -> None:
        fs, path = self.hadoop()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the folder configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder
    that is deleted when the application exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if sc.master.partition("[")[0] != "local":
        raise GrantmillError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_folder = ScratchFolder.create(
        Location(spark, tempfile.gettempdir()) / f"grantmill-{uuid.uuid4().hex}"
    )
    sc.setCheckpointDir(temp_folder.path)
    return Location(spark, sc.getCheckpointDir())


def create_scratch_folder(spark: SparkSession) -> ScratchFolder:
    """Create a folder on shared storage, deleted when the application or enclosing ``passing_scratch`` block exits."""
    folder = ScratchFolder.create(
        get_shared_folder(spark) / f"grantmill-{uuid.uuid4().hex}"
    )
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def passing_scratch() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the scratch folders that the current thread created inside the block.

    Yields a ``keep`` function that moves a ``materialize`` result to the enclosing scope and returns it.
    """
    outer_folders = _scoped_folders.get([])
    created_folders = []

    def keep(materialized_df: DataFrame) -> DataFrame:
        created_folders.remove(_folder_by_dataframe[materialized_df])
        outer_folders.append(_folder_by_dataframe[materialized_df])
        return materialized_df

    token = _scoped_folders.set(created_folders)
    try:
        yield keep
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Location:
    """Return the location of ``output_dir``, or a new scratch folder if it is not set."""
    return (
        Location(spark, str(output_dir)) if output_dir else create_scratch_folder(spark)
    )


def materialize(
    rows: DataFrame,
    options: Mapping[str, str] | None = None,
    read_as: StructType | None = None,
) -> DataFrame:
    """Write ``rows`` to Parquet with the writer ``options`` and read them back, truncating the lineage.

    ``read_as`` overrides the read schema. Unlike a checkpoint, Parquet supports downstream column pruning
    and gives Spark accurate size statistics.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    write_parquet(rows, (folder / "rows").path, options=options)
    materialized_df = spark.read.schema(read_as or rows.schema).parquet(
        (folder / "rows").path
    )
    _folder_by_dataframe[materialized_df] = folder
    return materialized_df


def materialize_with_count(
    rows: DataFrame, options: Mapping[str, str] | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, count("*").alias("n")), options
    )
    return materialized_df, observation.get["n"]


def release(*dfs: DataFrame) -> None:
    """Delete the files backing the given ``materialize`` results, which must not be read afterwards."""
    for df in dfs:
        _folder_by_dataframe.pop(df).remove()
