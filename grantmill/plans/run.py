"""One start of a job: where its extracts are, where its stages go, and how it treats bad data."""

import inspect
import json
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack
from copy import copy
from functools import partial, wraps
from typing import Any, TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from grantmill.errors import DataCheckError, RunSettingsError
from grantmill.features.lines import SHARE_COLUMNS, TOTAL_COLUMNS
from grantmill.operators.guards import Guard, SameKeys
from grantmill.operators.keys import Resolved
from grantmill.session import map_concurrently, job_settings, submit
from grantmill.sources.buckets import Buckets
from grantmill.sources.extracts import Extracts
from grantmill.sources.parquet import PARQUET_ENABLE_DICTIONARY
from grantmill.sources.scratch import (
    materialize,
    resolve_output_folder,
    passing_scratch,
)
from grantmill.sources.stored_table import StoredTable
from grantmill.sources.versions import format_partition_name
from grantmill.vocabulary import (
    AGENCY_KEY,
    CLAIMED_AMOUNT_COLUMNS,
    INELIGIBILITY,
    LINE_KEY,
    TARGETS,
)

log = logging.getLogger(__name__)

LINE_TABLE = "invoice_line_table"

# Few lines share an amount, so a dictionary would only add to its size.
_AMOUNTS = (
    *CLAIMED_AMOUNT_COLUMNS,
    "pg_valor_doc",
    "an_eleg_v",
    *TOTAL_COLUMNS,
    *SHARE_COLUMNS,
)

# Most of a stage is flags, dates and figures of companies, which recur far apart. The rule is set for the session,
# because Parquet writers that are open in one JVM all follow that of the one opened last.
STAGE_SETTINGS = {
    PARQUET_ENABLE_DICTIONARY: "true",
    **{f"{PARQUET_ENABLE_DICTIONARY}#{name}": "false" for name in _AMOUNTS},
    # A writer holds a dictionary for each of hundreds of columns.
    "parquet.dictionary.page.size": str(256 << 10),
    # Encoded pages are small enough to afford it.
    "parquet.compression.codec.zstd.level": "9",
}


class RunOptions(TypedDict, total=False):
    """The options of every job that stores tables.

    :param output_dir: where tables are kept; without it, a scratch folder that lasts until the application ends.
    :param agency: the only agency to read and replace; without it, all.
    :param strict: whether clashing keys, unmapped codes and unreadable values stop the run or are only reported.
    :param run_name: starts with the same name and ``output_dir`` skip the steps that any of them has finished.
        A start whose source or settings differ from those of a finished step is refused.
    :param supplied_dir: a folder of other teams' CSV files, with any columns, to use instead of ``project_features``.
    :param lists_dir: a folder of the agencies' hand-kept lists of ratios, consultants and closing projects.
    """

    output_dir: str | None
    agency: str | None
    strict: bool
    run_name: str | None
    supplied_dir: str | None
    lists_dir: str | None


class Run:
    """Stores stages under ``<output_dir>/<target>/<stage>`` and reports under ``<output_dir>/<target>/reports``.

    Use it as a context manager. Reports are written while later stages go on, and leaving the block waits
    for them and frees all intermediate results. Only what the run stored can be read afterwards. Within the
    block the session has the ``job_settings``, and for a ``dense`` run the ``STAGE_SETTINGS``.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        output_dir: str | None = None,
        *,
        target: str = INELIGIBILITY,
        agency: str | None = None,
        strict: bool = False,
        run_name: str | None = None,
        supplied_dir: str | None = None,
        lists_dir: str | None = None,
        dense: bool = True,
    ):
        if target not in TARGETS:
            raise ValueError(f"target must be one of {TARGETS}, not {target!r}")
        self.spark = spark
        self.extracts = Extracts(spark, source_dir, agency, lists_dir)
        self.root = resolve_output_folder(spark, output_dir)
        self.folder = self.root / target
        self.target = target
        self.agency = agency
        self.strict = strict
        self.run_name = run_name
        self.supplied_dir = supplied_dir and str(supplied_dir)
        self.lists_dir = lists_dir and str(lists_dir)
        self.dense = dense
        self.digests: dict[str, str] = {}
        # Set if two runs go side by side on the same extracts: the typed accounts that one stores for both.
        self.shared_accounts: Future | None = None
        self._scratch = ExitStack()
        self._pool = ThreadPoolExecutor()
        self._pending: list[Future] = []

    def __enter__(self) -> "Run":
        self._scratch.enter_context(
            job_settings(self.spark, STAGE_SETTINGS if self.dense else None)
        )
        self._scratch.enter_context(passing_scratch())
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        with self._scratch:
            self._pool.shutdown(cancel_futures=error is not None)
        if error is None:
            self.wait()

    def branch(self, name: str) -> "Run":
        """The same run, storing its stages and reports in a subfolder."""
        branch = copy(self)
        branch.folder = self.folder / name
        return branch

    def wait(self) -> None:
        """Wait for everything started with ``meanwhile``, and raise its first error."""
        for future in self._pending:
            future.result()

    def meanwhile(self, step: Callable[..., Any], *arguments: Any) -> Future:
        """Start a step that the next stage does not wait for."""
        future = submit(self.spark, self._pool, partial(step, *arguments))
        self._pending.append(future)
        return future

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.folder / name, self.agency)

    def load(self, stage: str) -> DataFrame:
        """A stage that this or an earlier start finished."""
        return self.table(stage).read()

    def load_report(self, name: str) -> DataFrame:
        return self.load(f"reports/{name}")

    def is_current(self, stage: str, sources: Iterable[str]) -> bool:
        """Whether the stage was stored when its ``sources`` had the ``digests`` that this run knows them to have.

        A strict run trusts only what a strict one stored.
        """
        writes = [version.facts for version in self.table(stage).in_force().values()]
        if not (writes and self.digests) or (
            self.strict and not all(facts.get("strict") for facts in writes)
        ):
            return False
        return all(
            facts.get("digests", {}).get(name) == self.digests[name]
            for facts in writes
            for name in sources
        )

    def reuse(
        self, stage: str, sources: Iterable[str], build: Callable[["Run"], DataFrame]
    ) -> DataFrame:
        """Load a stage if it is current, and otherwise have ``build`` store it."""
        return self.load(stage) if self.is_current(stage, sources) else build(self)

    def store(
        self,
        stage: str,
        rows: DataFrame,
        *guards: Guard,
        partition_by: Sequence[str] = AGENCY_KEY,
        buckets: Buckets | None = None,
        **facts: Any,
    ) -> DataFrame:
        """Write a stage, commit it if the guards agree, and return it as read back, which also cuts its lineage."""
        # Guards count after the last shuffle, where a task that is run again is not counted twice.
        rows = buckets.spread(rows) if buckets else rows
        for guard in guards:
            rows = guard.watch(rows)
        check = partial(self._verify, stage, guards)
        stored = self.table(stage).replace(
            rows, partition_by, check, buckets, **self._circumstances(), **facts
        )
        log.info("stored %s/%s", self.target, stage)
        return stored

    def store_lines(
        self, stage: str, rows: DataFrame, origin: DataFrame, *guards: Guard
    ) -> DataFrame:
        """Store a stage that has exactly the lines of ``origin``, each in its bucket of the invoice line table."""
        buckets = self.table(LINE_TABLE).last_write().buckets
        return self.store(
            stage, rows, SameKeys(origin, LINE_KEY), *guards, buckets=buckets
        )

    def store_by_agency(
        self,
        stage: str,
        tables: Mapping[str, DataFrame],
        common: StructType,
        guard_for: Callable[[str], Guard],
    ) -> None:
        """Write a stage in which each agency has its own columns and types, and commit it if every guard agrees."""
        guards = {agency: guard_for(agency) for agency in tables}
        watched = {
            agency: guard.watch(tables[agency]) for agency, guard in guards.items()
        }
        checks = {
            agency: partial(guard.verify, stage) for agency, guard in guards.items()
        }
        self.table(stage).replace_by_agency(
            watched, common, checks, **self._circumstances()
        )
        log.info("stored %s/%s", self.target, stage)

    def store_parts(
        self,
        stage: str,
        parts: Mapping[tuple, DataFrame],
        partition_by: Sequence[str],
        common: StructType,
    ) -> DataFrame:
        """Write a stage whose partitions have different columns, and return it as read back."""
        self.table(stage).replace_parts(parts, partition_by, common)
        log.info("stored %s/%s", self.target, stage)
        return self.load(stage)

    def report(self, name: str, rows: DataFrame) -> None:
        """Write a report beside the stages."""
        self.meanwhile(self.store, f"reports/{name}", rows)

    def check(self, name: str, findings: DataFrame) -> None:
        """Report what is wrong with the data. A strict run stops here if there is anything."""
        if self.strict:
            self.stop_on(name, self.store(f"reports/{name}", findings))
        else:
            self.report(name, findings)

    def stop_on(self, name: str, findings: DataFrame) -> None:
        """Stop a strict run if there are any findings."""
        if self.strict and (example := findings.first()):
            raise DataCheckError(
                f"{name}: found {example.asDict()}; see {self.table('reports').folder.path}"
            )

    def settle(
        self,
        source: str,
        resolved: Resolved,
        store: Callable[[DataFrame], DataFrame] = materialize,
    ) -> DataFrame:
        """The rows whose keys do not clash, after checking on those that do. Both come from one reduction."""
        resolved = resolved.materialized(store)
        self.check(f"clashing_{source}", resolved.clashes)
        return resolved.rows

    def _circumstances(self) -> dict[str, Any]:
        return {"digests": self.digests, "strict": self.strict}

    def _verify(self, stage: str, guards: Sequence[Guard], written: DataFrame) -> None:
        map_concurrently(self.spark, lambda guard: guard.verify(stage, written), guards)


def resumable(step: Callable[..., None]) -> Callable[..., None]:
    """Have a named run carry out ``step(run, ...)`` only once. It counts as finished when its reports are too."""

    @wraps(step)
    def unless_finished(run: Run, *arguments: Any) -> None:
        if run.run_name is None:
            step(run, *arguments)
            return
        finished = (
            run.folder / "finished_steps" / format_partition_name("run", run.run_name)
        )
        if run.agency is not None:
            finished /= format_partition_name("agency", run.agency)
        marker = finished / step.__name__
        settings = _serialize_step_settings(step, run, arguments)
        if not marker.exists():
            step(run, *arguments)
            run.wait()
            finished.publish(marker.name, settings)
        elif (earlier := marker.read_text()) != settings:
            raise RunSettingsError(
                f"the run {run.run_name} finished {marker.name} with {earlier}, not {settings}"
            )
        else:
            log.info(
                "%s of %s was finished by an earlier start", marker.name, run.target
            )

    return unless_finished


def _serialize_step_settings(
    step: Callable[..., None], run: Run, arguments: Sequence[Any]
) -> str:
    """Everything but the data that decides what a step stores."""
    call = inspect.signature(step).bind(run, *arguments)
    call.apply_defaults()
    source_dir = run.extracts.folder.path.rstrip("/")
    folders = {
        "source_dir": source_dir,
        "supplied_dir": run.supplied_dir,
        "lists_dir": run.lists_dir,
    }
    return json.dumps(call.arguments | {"run": folders | {"strict": run.strict}})
