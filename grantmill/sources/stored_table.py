"""A versioned table that each run fully overwrites, for one agency or for all agencies."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from grantmill.errors import MissingTableError
from grantmill.operators.columns import union_by_label
from grantmill.session import map_concurrently
from grantmill.sources.buckets import Buckets
from grantmill.sources.locations import Location
from grantmill.sources.parquet import write_parquet
from grantmill.sources.versions import TableVersion, Versions

# Validates the written rows before the commit, and raises to reject the write.
Check = Callable[[DataFrame], None]


class StoredTable:
    """A versioned table stored in ``folder``. If ``agency`` is set, only its rows are read and overwritten.

    If ``before`` is set to a version name, the table is read as it was just before that version (time travel).
    """

    def __init__(
        self, folder: Location, agency: str | None = None, before: str | None = None
    ):
        self.folder = folder
        self.agency = agency
        self.before = before
        self.versions = Versions(folder)

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        check: Check | None = None,
        buckets: Buckets | None = None,
        **facts: Any,
    ) -> DataFrame:
        """Write ``rows`` with ``facts`` as metadata and read them back. Nothing is committed if ``check`` raises."""
        version = self.versions.draft(rows, partition_by, buckets)
        written_df = version.read()
        if check:
            check(written_df)
        self.versions.commit(version, agency=self.agency, **facts)
        return written_df

    def replace_parts(
        self,
        parts: Mapping[tuple, DataFrame],
        partition_by: Sequence[str],
        common_schema: StructType,
    ) -> None:
        """Write one DataFrame per partition, each with its own columns. The agency must be the first partition value.

        The table schema merges ``common_schema`` with all partition schemas. Columns a partition lacks are read as null.
        """
        schemas = [common_schema, *(part.schema for part in parts.values())]
        fields = {field.name: field for schema in schemas for field in schema}
        version = self.versions.reserve(StructType(list(fields.values())), partition_by)
        map_concurrently(
            self.folder.spark,
            lambda values: write_parquet(parts[values], version.partition(values).path),
            parts,
        )
        version.folder.publish("_SUCCESS", "")
        part_metadata = [
            {"values": values, "columns": part.columns}
            for values, part in parts.items()
        ]
        self.versions.commit(version, agency=self.agency, parts=part_metadata)

    def replace_by_agency(
        self,
        tables: Mapping[str, DataFrame],
        common_schema: StructType,
        checks: Mapping[str, Check],
        **facts: Any,
    ) -> None:
        """Write each agency's rows with its own schema, and commit them atomically if all ``checks`` pass.

        Scoped to one agency, the table has exactly that agency's schema, or ``common_schema`` if nothing was written for it.
        """
        version = self.versions.reserve(common_schema, ["agency"])

        def write_and_validate(agency: str) -> None:
            write_parquet(
                tables[agency].drop("agency"), version.partition([agency]).path
            )
            checks[agency](version.read_agency(agency, tables[agency].schema))

        map_concurrently(self.folder.spark, write_and_validate, tables)
        version.folder.publish("_SUCCESS", "")
        schemas = {
            agency: tables[agency].schema.jsonValue() for agency in sorted(tables)
        }
        self.versions.commit(version, agency=self.agency, schemas=schemas, **facts)

    def exists(self) -> bool:
        return bool(self.in_force())

    def of(self, agency: str) -> "StoredTable":
        """Return this table scoped to one agency."""
        return StoredTable(self.folder, agency, self.before)

    def read(
        self, transform: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Read each agency's rows from the latest committed version that covers it.

        ``transform`` is applied separately to data stored with different schemas, and the results are unioned by label.
        """
        active_versions, dfs = self._required(), []
        overwritten_agencies = [
            agency for agency in active_versions if agency is not None
        ]
        for version_agency, version in active_versions.items():
            for df in self._frames(version):
                if version_agency is None and overwritten_agencies:
                    df = df.where(~col("agency").isin(overwritten_agencies))
                dfs.append(
                    transform(
                        df
                        if self.agency is None
                        else df.where(col("agency") == self.agency)
                    )
                )
        return union_by_label(dfs)

    def last_write(self) -> TableVersion:
        return next(iter(self._required().values()))

    def previous(self) -> "StoredTable":
        """Return the table as it was before its latest version."""
        return StoredTable(
            self.folder, self.agency, before=self.last_write().folder.name
        )

    def read_parts(self) -> dict[tuple, DataFrame]:
        """Read the partitions written by ``replace_parts``, each with only its own columns."""
        active_versions = self._required()
        parts = {}
        for version in active_versions.values():
            for part in version.facts["parts"]:
                agency = part["values"][0]
                if (
                    self.agency in (None, agency)
                    and active_versions.get(agency, version) is version
                ):
                    parts[tuple(part["values"])] = version.read_partition(
                        part["values"], part["columns"]
                    )
        return parts

    def in_force(self) -> dict[str | None, TableVersion]:
        """Return the active versions, newest first, keyed by agency. The key ``None`` means all agencies."""
        active_versions: dict[str | None, TableVersion] = {}
        for version in self.versions.newest_first():
            if self.before is not None and version.folder.name >= self.before:
                continue
            version_agency = version.facts["agency"]
            if self.agency is None or version_agency in (None, self.agency):
                active_versions.setdefault(version_agency, version)
            if version_agency in (None, self.agency):
                break
        return active_versions

    def _frames(self, version: TableVersion) -> list[DataFrame]:
        if "schemas" not in version.facts:
            return [version.read()]
        schemas = {
            agency: schema
            for agency, schema in version.facts["schemas"].items()
            if self.agency in (None, agency)
        }
        dfs = [
            version.read_agency(agency, StructType.fromJson(schema))
            for agency, schema in schemas.items()
        ]
        return dfs or [self.folder.spark.createDataFrame([], version.schema).limit(0)]

    def _required(self) -> dict[str | None, TableVersion]:
        active_versions = self.in_force()
        if not active_versions:
            scope = "" if self.agency is None else f" for agency {self.agency}"
            raise MissingTableError(
                f"{self.folder.path} has no finished write{scope}; run its stage first"
            )
        return active_versions
