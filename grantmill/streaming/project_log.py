"""A change log bucketed for per-batch lookups by project."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct

from grantmill.operators.joins import anti_join, semi_join
from grantmill.sources.change_log import BATCH_COLUMN, ChangeLog
from grantmill.sources.locations import Location
from grantmill.sources.scratch import materialize
from grantmill.vocabulary import PROJECT_KEY

# Projects with adjacent numbers are active at the same time, so they are bucketed by range. The same applies to lines.
PROJECTS_PER_RANGE = 4096
N_BUCKETS = 512


class ProjectLog(ChangeLog):
    """A change log that supports key lookups without a full scan or shuffle.

    ``key`` is the project key or a finer-grained one. If it includes ``n_linha``, a large project spans many buckets.
    """

    def __init__(
        self,
        folder: Location,
        fold: Callable[[DataFrame], DataFrame] = lambda changes: changes,
        key: Sequence[str] = PROJECT_KEY,
    ):
        line_range = (
            f"zeroifnull(n_linha) div {PROJECTS_PER_RANGE}" if "n_linha" in key else "0"
        )
        super().__init__(
            folder,
            fold,
            expr(f"pmod(n_proj div {PROJECTS_PER_RANGE} + {line_range}, {N_BUCKETS})"),
            order=key[1:],
        )
        self.key = key

    def for_keys_in(self, df: DataFrame) -> DataFrame:
        """Return the raw change rows for the keys in ``df``, using null-safe equality."""
        return self._matching(df, self.key)

    def for_projects_in(self, df: DataFrame) -> DataFrame:
        """Return the raw change rows for the projects in ``df``. The log must not be keyed by line."""
        return self._matching(df, PROJECT_KEY)

    def for_last_changed_projects(self) -> DataFrame:
        """Return the raw change rows for the projects affected by the last batch."""
        return (
            self.changes()
            if self.last_batch() == 0
            else self.for_projects_in(self.last_changes())
        )

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the distinct rows of ``df`` that are not yet in the log."""
        if not self.exists():
            return df.distinct()
        candidates = materialize(df.distinct())
        return anti_join(
            candidates, self.for_projects_in(candidates), df.columns, null_safe=True
        )

    def first_sightings(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the rows of a batch that are not yet in the log. A replay returns the same rows."""
        if not self.has_batch(batch_id):
            self.append(self.unseen(df), batch_id)
        return self.last_changes().drop(BATCH_COLUMN)

    def _matching(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        # Materialize the lookup keys so that Spark knows their size and can broadcast them if they are small.
        key_ranges = Observation()
        min_max_exprs = (
            struct(F.min(name), F.max(name)).alias(name) for name in key[1:]
        )
        keys_df = materialize(
            df.select(*key).distinct().observe(key_ranges, *min_max_exprs)
        )
        pruned_df = self.changes(near=keys_df)
        for name, (min_value, max_value) in key_ranges.get.items():
            pruned_df = pruned_df.where(
                isnull(name) | col(name).between(lit(min_value), lit(max_value))
            )
        return semi_join(pruned_df, keys_df, key, null_safe=True)
