"""Bucketed Parquet directories, which can be joined or grouped on the bucket key without a shuffle.

Spark tracks bucketing only in its catalog, so a table is registered temporarily while a directory is written or
opened. The table is always external, so dropping it does not delete the files.
"""

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from grantmill.functions.names import quoted
from grantmill.sources.locations import Location
from grantmill.sources.parquet import parquet_writer
from grantmill.sources.scratch import materialize, create_scratch_folder

# Target rows per bucket. Each bucket is one task, and is sized below the maximum only to use otherwise idle cores.
FEWEST_ROWS, MOST_ROWS = 5_000, 250_000

# Skew limits for a bucket before aggregation, as multiples of the mean bucket size and of ``MOST_ROWS``.
MOST_SKEW, MOST_SURPLUS = 1.5, 8


class Buckets(NamedTuple):
    """A bucketing spec that assigns each row to one of ``n`` buckets by the hash of ``columns``."""

    columns: Sequence[str]
    n: int

    @classmethod
    def sized_for(cls, rows: DataFrame, columns: Sequence[str]) -> "Buckets":
        """Return a spec sized for ``rows``, which should already be materialized."""
        return cls.holding(rows.sparkSession, rows.count(), columns)

    @classmethod
    def holding(
        cls, spark: SparkSession, n_rows: int, columns: Sequence[str]
    ) -> "Buckets":
        """Return a spec sized for ``n_rows`` rows, capped at Spark's maximum bucket count."""
        parallelism = min(spark.sparkContext.defaultParallelism, n_rows // FEWEST_ROWS)
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        return cls(
            columns,
            min(max_buckets, max(1, parallelism, math.ceil(n_rows / MOST_ROWS))),
        )

    def or_earlier(self, previous: "Buckets | None") -> "Buckets":
        """Reuse the ``previous`` version's bucket count if within a factor of two, so both join without a shuffle."""
        return (
            self._replace(n=previous.n)
            if previous and self.n / 2 <= previous.n <= self.n * 2
            else self
        )

    def are_even_for(self, group_counts: DataFrame) -> bool:
        """Return whether groups of the given sizes (``n_rows``) would keep every bucket within the skew limits."""
        sizes = group_counts.groupBy(pmod(F.hash(*self.columns), lit(self.n))).agg(
            F.sum("n_rows").alias("n_rows")
        )
        max_size, total = sizes.agg(F.max("n_rows"), F.sum("n_rows")).first()
        return not total or max_size <= min(
            MOST_SKEW * total / self.n, MOST_SURPLUS * MOST_ROWS
        )

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, bucketed by this spec if all bucket columns are present."""
        if not set(self.columns) <= set(rows.columns):
            return materialize(rows)
        folder = create_scratch_folder(rows.sparkSession) / "rows"
        self.write(self.spread(rows), folder)
        return self.read(folder, rows.schema)

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. Spark skips the shuffle if the partitioning already matches."""
        return rows.repartition(self.n, *self.columns)

    def write(
        self,
        rows: DataFrame,
        folder: Location,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Write rows returned by ``spread`` or ``read``. Any other input produces one file per task and bucket."""
        with _temporary_catalog_table(folder.spark) as table:
            writer = parquet_writer(rows, partition_by, options).bucketBy(
                self.n, *self.columns
            )
            writer.saveAsTable(table, path=folder.qualified_path())

    def read(self, folder: Location, schema: StructType) -> DataFrame:
        """Read the output of ``write``. ``column=value`` partition directories populate that column of ``schema``."""
        with _temporary_catalog_table(folder.spark) as table:
            folder.spark.sql(
                f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet"
                f" CLUSTERED BY ({', '.join(map(quoted, self.columns))}) INTO {self.n} BUCKETS LOCATION :folder",
                {"folder": folder.qualified_path()},
            )
            df = folder.spark.table(table)
        return (
            df.to(schema.toNullable())
            if any(field.metadata for field in schema)
            else df
        )


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table = f"spark_catalog.default.grantmill_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
