"""Incrementally maintain the current invoice lines and their aggregates as review documents arrive.

State is keyed by line, with a small index of each project's current document. The cost of a batch is therefore
proportional to its changes: it looks up only its own lines, regardless of project size, and updates totals with deltas.
"""

from functools import partial
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, min_by, struct, when

from grantmill.features.documents import (
    DOCUMENT_KEY,
    get_current_documents,
    get_current_rows,
    filter_to_current_documents,
    precedence_key,
    version,
    with_fingerprint,
)
from grantmill.features.lines import is_claim, is_ineligible, is_sampled
from grantmill.functions.money import euros, sum_cents, sum_money
from grantmill.functions.tax_numbers import parse_company_id
from grantmill.operators.joins import left_join, semi_join, match
from grantmill.operators.keys import FINGERPRINT, get_new_rows
from grantmill.operators.ordering import max_rows_per_group
from grantmill.sources.change_log import BATCH_COLUMN
from grantmill.sources.extracts import Extracts
from grantmill.sources.locations import Location
from grantmill.sources.scratch import (
    materialize,
    resolve_output_folder,
    passing_scratch,
)
from grantmill.streaming.feed import Feed, FeedOptions, add_up
from grantmill.streaming.project_log import ProjectLog
from grantmill.vocabulary import (
    LINE_KEY,
    PROJECT_KEY,
    PROJECT_SUPPLIER_KEY,
    SUPPLIER_KEY,
)

# Key of a project's current document. Different formats of its number may tie on ``rank``; ``n_doc`` is their version.
_RANKED_DOCUMENT_KEY = (*DOCUMENT_KEY, "rank")
_ROW_DEDUP_KEY = (*DOCUMENT_KEY, "n_linha", FINGERPRINT)


class CurrentLines:
    """A stored table of the invoice rows in each project's current document.

    A merge writes only rows that are new and current. Rows of a superseded document are excluded from
    reads immediately and physically removed when their bucket is compacted.

    ``log`` is the source of truth. ``documents`` is an index over it that holds the ``rank`` of each
    project's current document. The index lags by one batch and is updated at the start of the next merge.
    """

    def __init__(self, folder: Location):
        self.log = ProjectLog(folder / "rows", self._not_superseded, LINE_KEY)
        self.documents = ProjectLog(folder / "documents", _max_rank_per_project)

    def merge(self, incoming_df: DataFrame, batch_id: int | None = None) -> None:
        """Merge incoming invoice rows, ignoring duplicates and late-arriving rows of superseded documents."""
        df = with_fingerprint(incoming_df).drop("loaded_at")
        if not self.log.exists():
            self.log.append(filter_to_current_documents(df).distinct(), batch_id)
        elif batch_id is None or not self.log.has_batch(batch_id):
            with passing_scratch():
                last_batch_df = self.log.last_changes().withColumn(
                    "rank", precedence_key()
                )
                self.documents.append(
                    _max_rank_per_project(last_batch_df), self.log.last_batch()
                )
                candidates = semi_join(
                    df,
                    self._not_superseded(materialize(get_current_documents(df))),
                    DOCUMENT_KEY,
                )
                self.log.append(
                    get_new_rows(
                        candidates, self.log.for_keys_in(candidates), _ROW_DEDUP_KEY
                    ),
                    batch_id,
                )

    def read(self) -> DataFrame:
        """Return the deduplicated current rows across all merges, with ``n_doc`` set to the document version."""
        return (
            get_current_rows(self.log.changes())
            .dropDuplicates(list(_ROW_DEDUP_KEY))
            .drop(BATCH_COLUMN, FINGERPRINT)
        )

    def touched_rows(self) -> DataFrame:
        """Return all current rows of the lines affected by the last batch, with ``rank`` and ``is_new`` columns."""
        df = added_df = self.log.last_changes().withColumn("rank", precedence_key())
        if self.documents.exists():
            ranked_df = self.log.for_keys_in(added_df).withColumn(
                "rank", precedence_key()
            )
            df = match(
                ranked_df,
                added_df.select(*PROJECT_KEY, "rank").distinct(),
                [*PROJECT_KEY, "rank"],
            )
        return df.withColumns(
            {"n_doc": version(), "is_new": F.col(BATCH_COLUMN) == self.log.last_batch()}
        ).drop(BATCH_COLUMN)

    def superseded_projects(self) -> DataFrame:
        """Return the projects whose current document was replaced by the last batch, which must not be the first."""
        ranked_df = self._with_known_rank(
            self.log.last_changes().select(*DOCUMENT_KEY).distinct()
        )
        return ranked_df.where(precedence_key() > F.col("rank")).select(*PROJECT_KEY)

    def _not_superseded(self, rows: DataFrame) -> DataFrame:
        return (
            self._with_known_rank(rows)
            .where(isnull("rank") | (precedence_key() >= F.col("rank")))
            .drop("rank")
        )

    def _with_known_rank(self, rows: DataFrame) -> DataFrame:
        return left_join(
            rows,
            _max_rank_per_project(self.documents.for_projects_in(rows)).drop(
                BATCH_COLUMN
            ),
            PROJECT_KEY,
        )


def document_totals(current_df: DataFrame) -> DataFrame:
    """Return the row count and total claimed amount of each project's current document."""
    return current_df.groupBy(*DOCUMENT_KEY).agg(
        count("*").alias("n_rows"), sum_money("desp_eleg").alias("total_desp_eleg")
    )


def merge_invoice_delivery(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    agency: str | None = None,
) -> DataFrame:
    """Merge the invoice rows in ``source_dir`` into the current lines table and return each project's totals."""
    table = CurrentLines(
        resolve_output_folder(spark, output_dir) / "current_invoice_lines"
    )
    table.merge(Extracts(spark, source_dir, agency)["invoice_lines"])
    return document_totals(table.read())


def stream_current_lines(
    spark: SparkSession, source_dir: str, **options: Unpack[FeedOptions]
) -> DataFrame:
    """Incrementally maintain each project's current document and the totals of its valid lines."""
    feed = Feed(spark, source_dir, "current_lines", **options)
    lines = CurrentLines(feed.folder / "lines")

    def compute_deltas(rows: DataFrame, batch_id: int) -> DataFrame:
        lines.merge(rows, batch_id)
        sign = F.col("sign")
        return (
            _line_changes(lines)
            .groupBy(*_RANKED_DOCUMENT_KEY)
            .agg(
                count("*").alias("n_touched"),
                F.sum(sign).alias("n_lines"),
                F.sum(sign * F.col("is_sampled").cast("int")).alias("n_sampled"),
                F.sum(sign * F.col("is_ineligible").cast("int")).alias("n_ineligible"),
                sum_cents(sign * F.col("desp_eleg")).alias("cents"),
            )
        )

    def aggregate_current_documents(changes: DataFrame) -> DataFrame:
        return max_rows_per_group(
            add_up(changes, _RANKED_DOCUMENT_KEY), PROJECT_KEY, F.col("rank")
        )

    totals = feed.follow(
        _read_line_facts(feed),
        ProjectLog(feed.folder / "projects", aggregate_current_documents),
        compute_deltas,
    )
    return totals.select(
        *DOCUMENT_KEY,
        "n_lines",
        "n_sampled",
        "n_ineligible",
        euros("cents").alias("total_desp_eleg"),
    )


def stream_supplier_totals(
    spark: SparkSession, source_dir: str, **options: Unpack[FeedOptions]
) -> DataFrame:
    """Incrementally maintain each supplier's line count, project count and spend, retracting superseded documents.

    Totals per project and supplier are stored as well. They show when a supplier enters or leaves a project, and
    provide the amounts to retract for a superseded document without rereading its lines.
    """
    feed = Feed(spark, source_dir, "supplier_totals", **options)
    lines = CurrentLines(feed.folder / "lines")
    project_supplier_log = ProjectLog(
        feed.folder / "supplies",
        partial(add_up, key=PROJECT_SUPPLIER_KEY),
        PROJECT_SUPPLIER_KEY,
    )

    def compute_deltas(rows: DataFrame, batch_id: int) -> DataFrame:
        lines.merge(rows, batch_id)
        is_first_batch = not lines.documents.exists()
        if not project_supplier_log.has_batch(batch_id):
            deltas_df = (
                _line_changes(lines)
                .where("sign != 0")
                .groupBy(*PROJECT_SUPPLIER_KEY)
                .agg(
                    F.sum("sign").alias("n_lines"),
                    sum_cents(F.col("sign") * F.col("desp_eleg")).alias("cents"),
                )
            )
            if not is_first_batch:
                superseded_df = project_supplier_log.fold(
                    project_supplier_log.for_projects_in(lines.superseded_projects())
                )
                deltas_df = deltas_df.union(
                    superseded_df.selectExpr(
                        *PROJECT_SUPPLIER_KEY, "-n_lines", "-cents"
                    )
                )
            project_supplier_log.append(deltas_df, batch_id)
        last_batch_df = project_supplier_log.last_changes()
        return _supplier_deltas(
            (
                last_batch_df
                if is_first_batch
                else project_supplier_log.for_keys_in(last_batch_df)
            ),
            batch_id,
        )

    totals = feed.follow(
        _read_line_facts(feed),
        feed.totals_table("suppliers", SUPPLIER_KEY),
        compute_deltas,
    )
    return totals.select(
        *SUPPLIER_KEY,
        F.col("n_lines").alias("num_rubricas_fornec"),
        F.col("n_projects").alias("projs_fornc_fornece"),
        euros("cents").alias("total_desp_eleg_fornc"),
    )


def _max_rank_per_project(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*PROJECT_KEY).agg(
        F.max("rank").alias("rank"), F.max(BATCH_COLUMN).alias(BATCH_COLUMN)
    )


def _read_line_facts(feed: Feed) -> DataFrame:
    """Stream the invoice rows, selecting only the columns that must be stored as state."""
    return with_fingerprint(feed.stream("invoice_lines")).select(
        *DOCUMENT_KEY,
        "n_linha",
        FINGERPRINT,
        is_claim().eqNullSafe(True).alias("is_claim"),
        is_sampled().alias("is_sampled"),
        is_ineligible().alias("is_ineligible"),
        parse_company_id(F.col("doc_nif")).alias("nif_fornecedor"),
        "desp_eleg",
    )


def _line_changes(lines: CurrentLines) -> DataFrame:
    """Return the lines affected by the last batch. ``sign`` is 1 if a line became valid, -1 if invalidated, else 0.

    Documents are append-only, so a line is valid from its first claim until a conflicting claim arrives. Both the
    addition and the retraction therefore use the values of the first claim.
    """
    fingerprint = F.col(FINGERPRINT)
    prior_fingerprint = when(~F.col("is_new"), F.col(FINGERPRINT))
    is_valid, was_valid = (
        (F.min(col) == F.max(col)).eqNullSafe(True).cast("int")
        for col in (fingerprint, prior_fingerprint)
    )
    first_claim = min_by(
        struct("is_sampled", "is_ineligible", "nif_fornecedor", "desp_eleg"), "is_new"
    )
    changes_df = (
        lines.touched_rows()
        .groupBy(*_RANKED_DOCUMENT_KEY, "n_linha", "is_claim")
        .agg(
            (F.col("is_claim").cast("int") * (is_valid - was_valid)).alias("sign"),
            first_claim.alias("first_claim"),
        )
    )
    return changes_df.select(*_RANKED_DOCUMENT_KEY, "sign", "first_claim.*")


def _supplier_deltas(history_df: DataFrame, batch_id: int) -> DataFrame:
    """Compute a batch's per-supplier deltas from the full delta history of the project-supplier pairs it changed."""
    n_lines = F.col("n_lines")
    is_new = F.col(BATCH_COLUMN) == batch_id
    total_lines = F.sum(n_lines)
    added_lines = F.sum(when(is_new, n_lines))
    deltas_df = history_df.groupBy(*PROJECT_SUPPLIER_KEY).agg(
        added_lines.alias("n_lines"),
        ((total_lines > 0).cast("int") - (total_lines > added_lines).cast("int")).alias(
            "n_projects"
        ),
        F.sum(when(is_new, F.col("cents"))).alias("cents"),
    )
    return deltas_df.groupBy(*SUPPLIER_KEY).agg(
        *(F.sum(name).alias(name) for name in ("n_lines", "n_projects", "cents"))
    )
