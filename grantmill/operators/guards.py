"""Integrity checks that a stage neither drops nor duplicates rows."""

from collections.abc import Callable, Mapping, Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from grantmill.errors import RowIntegrityError

_checksum_cache: WeakKeyDictionary[DataFrame, dict[tuple, Mapping[str, int]]] = (
    WeakKeyDictionary()
)


class Guard:
    """Base class for table write validation. The write is committed only if ``verify`` does not raise."""

    def watch(self, df: DataFrame) -> DataFrame:
        """Return the DataFrame to write, with any metrics this guard observes during the write attached."""
        return df

    def verify(self, table_name: str, written_df: DataFrame) -> None:
        """Raise ``RowIntegrityError`` if the written table fails validation."""


class UniqueKeysGuard(Guard):
    """Check that the table has no duplicate keys."""

    def __init__(self, key: Sequence[str]):
        self.key = key

    def verify(self, table_name: str, written_df: DataFrame) -> None:
        duplicate = written_df.groupBy(*self.key).count().where("count > 1").first()
        if duplicate:
            raise RowIntegrityError(
                f"{table_name} has a repeated key: {duplicate.asDict()}"
            )


class CallbackGuard(Guard):
    """Validate the written rows with a callback that raises to reject the write."""

    def __init__(self, callback: Callable[[DataFrame], None]):
        self.look = callback

    def verify(self, table_name: str, written_df: DataFrame) -> None:
        self.look(written_df)


class SameKeys(Guard):
    """Check that the table has exactly the keys of ``origin``, each ``copies`` times.

    With row counts alone, a duplicated row could mask a dropped one, so checksums of the key hashes are compared
    too. Metrics for the new table are observed during the write. Cached metrics are used for ``origin`` if it
    passed this guard itself; otherwise its key columns are scanned.
    """

    def __init__(self, origin: DataFrame, key: Sequence[str], copies: int = 1):
        self.origin = origin
        self.key = tuple(key)
        self.copies = copies
        self.written = Observation()

    def where(self, condition: Column) -> "SameKeys":
        """Return an equivalent guard for a subset of the table that is written separately."""
        return SameKeys(self.origin.where(condition), self.key, self.copies)

    def watch(self, df: DataFrame) -> DataFrame:
        return df.observe(self.written, *_checksum_aggregates(self.key))

    def verify(self, table_name: str, written_df: DataFrame) -> None:
        expected = (
            _checksum_cache.get(self.origin, {}).get(self.key)
            or self.origin.agg(*_checksum_aggregates(self.key)).first()
        )
        _verify_checksums(table_name, self.written.get, expected, self.copies)
        _checksum_cache[written_df] = {self.key: self.written.get}


def _checksum_aggregates(key: Sequence[str]) -> list[Column]:
    return [
        count("*").alias("rows"),
        coalesce(F.sum(F.hash(*key)), lit(0)).alias("checksum"),
    ]


def _verify_checksums(
    table_name: str, actual: Mapping[str, int], expected: Mapping[str, int], copies: int
) -> None:
    if actual["rows"] != expected["rows"] * copies:
        raise RowIntegrityError(
            f"{table_name} has {actual['rows']} rows instead of {expected['rows'] * copies}"
        )
    if actual["checksum"] != expected["checksum"] * copies:
        raise RowIntegrityError(
            f"{table_name} does not have the keys of the table it was made from"
        )
