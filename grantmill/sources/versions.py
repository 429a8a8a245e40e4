"""Versioned Parquet writes with atomic commits.

Each write goes to a new folder and is committed by publishing a small marker file after the data has been
written and validated. Readers rely only on commit markers, so an interrupted write is never visible, and
files that a reader may be using are never overwritten or deleted.
"""

import json
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import count
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, regexp_replace, try_url_decode
from pyspark.sql.types import StructType

from grantmill.sources.buckets import Buckets
from grantmill.sources.locations import Location
from grantmill.sources.parquet import write_parquet

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def is_version_name(name: str) -> bool:
    """Return whether ``name`` is a version name: a sequence number plus a random suffix unique to each attempt."""
    return re.fullmatch(r"[0-9]{8}-[0-9a-f]{8}", name) is not None


def format_partition_name(column: str, value: str) -> str:
    """Return the Hive-style partition folder name, escaped as Spark expects."""
    escaped = re.sub(
        r"[^\w\x80-\U0010ffff-]", lambda match: f"%{ord(match[0]):02X}", value
    )
    return f"{column}={escaped or _HIVE_DEFAULT_PARTITION}"


def parse_partition_value(name: str) -> str | None:
    """Decode the partition value from a folder name, with or without a ``column=`` prefix."""
    value = unquote(name.split("=", 1)[-1])
    return None if value in ("", _HIVE_DEFAULT_PARTITION) else value


def parse_partition_values(names: Column) -> Column:
    """Column equivalent of ``parse_partition_value``, except that an empty value yields an empty string."""
    escaped = regexp_replace(names, rf"\A([^=]*=)?({_HIVE_DEFAULT_PARTITION}\z)?", "")
    return coalesce(try_url_decode(F.replace(escaped, lit("+"), lit("%2B"))), escaped)


@dataclass(frozen=True)
class TableVersion:
    """A single table version: a folder of Parquet files and the metadata in its commit marker."""

    folder: Location
    schema: StructType
    partition_by: Sequence[str] = ()
    facts: Mapping[str, Any] = field(default_factory=dict)
    buckets: Buckets | None = None

    def read(self) -> DataFrame:
        if self.buckets:
            df = self.buckets.read(self.folder, self.schema)
        else:
            df = self.folder.spark.read.schema(self.schema).parquet(self.folder.path)
        if not self.partition_by:
            return df
        # Spark puts partition columns last and reads an empty partition value as null.
        if (self.folder / format_partition_name(self.partition_by[0], "")).exists():
            df = df.withColumn(
                self.partition_by[0], coalesce(self.partition_by[0], lit(""))
            )
        return df.selectExpr(
            *self.partition_by, f"* EXCEPT ({', '.join(self.partition_by)})"
        )

    def read_partition(
        self, values: Sequence[str], columns: Sequence[str]
    ) -> DataFrame:
        """Read the given columns of one partition, for versions whose partitions have different columns."""
        schema = StructType([self.schema[name] for name in columns])
        return self.folder.spark.read.schema(schema).parquet(
            self.partition(values).path
        )

    def read_agency(self, agency: str, schema: StructType) -> DataFrame:
        """Read one agency's rows, for versions in which each agency has its own ``schema``."""
        file_schema = StructType(
            [column for column in schema if column.name != "agency"]
        )
        df = self.folder.spark.read.schema(file_schema).parquet(
            self.partition([agency]).path
        )
        return df.select(lit(agency).alias("agency"), "*")

    def partition(self, values: Sequence[str]) -> Location:
        """Return the subfolder for the given partition values."""
        folder = self.folder
        for name, value in zip(self.partition_by, values, strict=True):
            folder /= format_partition_name(name, value)
        return folder


class Versions:
    """The version history of one table. Concurrent writers must not write the same rows."""

    def __init__(self, folder: Location):
        self.folder = folder

    @cached_property
    def _numbers(self) -> Iterator[int]:
        used_numbers = (
            int(entry.name.partition("-")[0])
            for entry in self.folder.entries()
            if is_version_name(entry.name)
        )
        return count(1 + max(used_numbers, default=0))

    def reserve(
        self, schema: StructType, partition_by: Sequence[str] = ()
    ) -> TableVersion:
        """Allocate the folder name for the next version."""
        return TableVersion(
            self.folder / f"{next(self._numbers):08d}-{uuid.uuid4().hex[:8]}",
            schema,
            tuple(partition_by),
        )

    def draft(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        buckets: Buckets | None = None,
    ) -> TableVersion:
        """Stage ``df`` as a version that is invisible until committed. With ``buckets``, repartition it by bucket first."""
        version = self.reserve(df.schema, partition_by)
        if buckets:
            buckets.write(df, version.folder, partition_by)
        else:
            write_parquet(df, version.folder.path, partition_by)
        return replace(version, buckets=buckets)

    def commit(self, version: TableVersion, **facts: Any) -> TableVersion:
        """Publish the commit marker for a fully written version, recording ``facts`` as its metadata."""
        marker = {
            "schema": version.schema.jsonValue(),
            "partition_by": version.partition_by,
            "facts": facts,
        }
        self.folder.publish(
            f"{version.folder.name}.json",
            json.dumps(marker | {"buckets": version.buckets}),
        )
        return replace(version, facts=facts)

    def newest_first(self) -> Iterator[TableVersion]:
        """Yield the committed versions, newest first. Commit markers are read lazily."""
        for entry in reversed(self.folder.children()):
            if entry.name.endswith(".json") and is_version_name(
                entry.name.removesuffix(".json")
            ):
                marker = json.loads(entry.read_text())
                folder = self.folder / entry.name.removesuffix(".json")
                schema = StructType.fromJson(marker["schema"])
                buckets = marker.get("buckets")
                yield TableVersion(
                    folder,
                    schema,
                    marker["partition_by"],
                    marker["facts"],
                    buckets and Buckets(*buckets),
                )
