"""A merge-on-read table that is updated incrementally, without a full rewrite per batch."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from grantmill.errors import MissingTableError
from grantmill.sources.locations import Location
from grantmill.sources.versions import TableVersion, Versions

BATCH_COLUMN = "batch_no"
DEFAULT_COMPACT_AFTER = 16

_BUCKET_COLUMN = "bucket_no"


class _Segment(NamedTuple):
    """A write that contains rows of a bucket, and its level: the number of times those rows have been compacted."""

    write: str
    level: int


# Maps each bucket's subdirectory to its segments, oldest first.
_SegmentsByBucket = Mapping[str, list[_Segment]]


class ChangeLog:
    """An append-only log of change batches, with a ``fold`` function that merges them into the current table state.

    Each row carries its batch ID in ``batch_no``. ``fold`` must preserve its input columns and be associative:
    merging some consecutive batches first must not change the result of merging all of them.

    ``bucket`` is an optional low-cardinality integer expression. Rows are partitioned by it, so that readers
    that need only some keys can prune the other buckets. ``fold`` must not combine rows from different buckets.
    Rows within a bucket are sorted by ``order``, so that filters on those columns skip most of a large bucket.

    When a bucket has more than ``compact_after`` segments at one level, they are compacted into one at the next level.
    Untouched buckets are therefore never rewritten, and each row is rewritten only a logarithmic number of times.
    """

    def __init__(
        self,
        folder: Location,
        fold: Callable[[DataFrame], DataFrame] = lambda changes: changes,
        bucket: Column | None = None,
        compact_after: int = DEFAULT_COMPACT_AFTER,
        order: Sequence[str] = (),
    ):
        self.folder = folder
        self.fold = fold
        self.bucket = bucket
        self.compact_after = compact_after
        self.order = order
        self.versions = Versions(folder)
        self._written: TableVersion | None = None

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        return self._newest().facts["batch"] if self.exists() else -1

    def has_batch(self, batch_id: int) -> bool:
        return self.exists() and batch_id <= self.last_batch()

    def exists(self) -> bool:
        return self._written is not None or any(self.versions.newest_first())

    def append(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Append a batch, using the next ID by default. Idempotent: a batch replayed after a restart is skipped."""
        batch_id = self.last_batch() + 1 if batch_id is None else batch_id
        if not self.has_batch(batch_id):
            while to_compact := self._due_for_compaction():
                self._write(
                    self.fold(self._read(to_compact)),
                    self.last_batch(),
                    replaced=to_compact,
                )
            self._write(
                changes.withColumn(BATCH_COLUMN, lit(batch_id).cast("long")),
                batch_id,
                replaced={},
            )

    def changes(self, near: DataFrame | None = None) -> DataFrame:
        """Return the unmerged changes, optionally pruned to the buckets that the rows of ``near`` map to."""
        segments = self._parts()
        if near is not None:
            buckets = {
                f"{_BUCKET_COLUMN}={bucket}"
                for (bucket,) in near.select(self.bucket).distinct().collect()
            }
            segments = {
                bucket: segments[bucket] for bucket in buckets & segments.keys()
            }
        return self._read(segments)

    def last_changes(self) -> DataFrame:
        """Return the rows of the most recently appended batch."""
        return self._newest().read().drop(_BUCKET_COLUMN)

    def read(self) -> DataFrame:
        """Return the current state of the table."""
        return self.fold(self.changes()).drop(BATCH_COLUMN)

    def needed_writes(self) -> set[str]:
        """Return the names of the directories that the table still references."""
        return {
            self._newest().folder.name,
            *(seg.write for segments in self._parts().values() for seg in segments),
        }

    def _newest(self) -> TableVersion:
        """Return the latest version, whose commit marker lists all segments.

        The log has a single writer, which caches this version to avoid a directory listing.
        """
        latest = self._written or next(self.versions.newest_first(), None)
        if latest is None:
            raise MissingTableError(f"{self.folder.path} has no finished write")
        return latest

    def _parts(self) -> dict[str, list[_Segment]]:
        manifest = self._newest().facts["parts"] if self.exists() else {}
        return {
            bucket: [_Segment(*entry) for entry in entries]
            for bucket, entries in manifest.items()
        }

    def _read(self, segments: _SegmentsByBucket) -> DataFrame:
        latest_df = self.last_changes()
        paths = [
            (self.folder / seg.write / bucket).path
            for bucket, segs in segments.items()
            for seg in segs
        ]
        return (
            self.folder.spark.read.schema(latest_df.schema).parquet(*paths)
            if paths
            else latest_df.limit(0)
        )

    def _due_for_compaction(self) -> _SegmentsByBucket:
        candidates = {
            bucket: [s for s in segs if s.level == segs[-1].level]
            for bucket, segs in self._parts().items()
        }
        return {
            bucket: segs
            for bucket, segs in candidates.items()
            if len(segs) > self.compact_after
        }

    def _write(self, df: DataFrame, batch_id: int, replaced: _SegmentsByBucket) -> None:
        if self.bucket is None:
            draft, buckets = self.versions.draft(df), [""]
        else:
            # Rebalancing keeps the file count per bucket low while still splitting a skewed bucket across tasks.
            rebalanced = df.withColumn(_BUCKET_COLUMN, self.bucket).hint(
                "rebalance", _BUCKET_COLUMN
            )
            draft = self.versions.draft(
                rebalanced.sortWithinPartitions(_BUCKET_COLUMN, *self.order),
                [_BUCKET_COLUMN],
            )
            buckets = [entry.name for entry in draft.folder.entries()]
        segments = self._parts()
        for bucket, compacted in replaced.items():
            del segments[bucket][-len(compacted) :]
        for bucket in buckets:
            level = replaced[bucket][0].level + 1 if replaced else 0
            segments.setdefault(bucket, []).append(_Segment(draft.folder.name, level))
        self._written = self.versions.commit(draft, batch=batch_id, parts=segments)
