"""Shared infrastructure for streaming jobs: source, checkpoint and stored tables."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantmill.operators.keys import get_last_row_per_key
from grantmill.sources.change_log import BATCH_COLUMN, ChangeLog
from grantmill.sources.extracts import Extracts
from grantmill.sources.scratch import resolve_output_folder, passing_scratch
from grantmill.streaming.project_log import ProjectLog
from grantmill.vocabulary import PROJECT_KEY

# Maps a micro-batch DataFrame and its batch ID to the changes to append.
BatchChangesFunction = Callable[[DataFrame, int], DataFrame]


class FeedOptions(TypedDict, total=False):
    """Options common to all streaming jobs.

    :param output_dir: directory for the checkpoint and tables; defaults to a scratch folder.
    :param agency: the only agency to process; defaults to all agencies.
    :param files_per_batch: maximum number of files per micro-batch; by default, batches are limited by size.
    :param every: trigger interval, such as ``"5 minutes"``; by default, the job processes all available data and stops.
    """

    output_dir: str | None
    agency: str | None
    files_per_batch: int | None
    every: str | None


def add_up(differences: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sum the deltas of a change log by ``key``, dropping keys whose totals are all 0."""
    measures = differences.drop(*key, BATCH_COLUMN).dtypes
    totals = differences.groupBy(*key).agg(
        *(F.sum(name).cast(dtype).alias(name) for name, dtype in measures),
        F.max(BATCH_COLUMN).alias(BATCH_COLUMN),
    )
    return totals.where(" OR ".join(f"{name} != 0" for name, _ in measures))


class Feed:
    """A streaming job whose checkpoint and tables are stored under ``<output_dir>/<name>``."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        name: str,
        output_dir: str | None = None,
        *,
        agency: str | None = None,
        files_per_batch: int | None = None,
        every: str | None = None,
    ):
        self.extracts = Extracts(spark, source_dir, agency)
        self.folder = resolve_output_folder(spark, output_dir) / name
        self.files_per_batch = files_per_batch
        self.every = every

    def stream(self, table: str) -> DataFrame:
        return self.extracts.stream(table, self.files_per_batch)

    def project_table(self, name: str) -> ProjectLog:
        """Return a table that upserts by project, keeping the latest row for each."""
        return ProjectLog(
            self.folder / name,
            lambda changes: get_last_row_per_key(changes, PROJECT_KEY, BATCH_COLUMN),
        )

    def totals_table(self, name: str, key: Sequence[str]) -> ChangeLog:
        """Return a table that stores per-batch deltas and sums them by ``key`` using ``add_up``."""
        return ChangeLog(self.folder / name, partial(add_up, key=key))

    def follow(
        self,
        stream_df: DataFrame,
        table: ChangeLog,
        compute_changes: BatchChangesFunction,
    ) -> DataFrame:
        """Run the stream, appending each micro-batch's changes to ``table`` exactly once, and return its contents."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not table.has_batch(batch_id):
                with passing_scratch():
                    table.append(compute_changes(batch_df, batch_id), batch_id)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        query = (
            stream_df.writeStream.option(
                "checkpointLocation", (self.folder / "checkpoint").path
            )
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not table.exists():
            # No data has arrived yet. Process an empty batch, numbered before the first, to initialize the table schemas.
            process_batch(
                stream_df.sparkSession.createDataFrame([], stream_df.schema).limit(0),
                -1,
            )
        return table.read()
