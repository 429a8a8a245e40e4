"""Point-in-time supplier features, computed as of each line's first load to prevent data leakage.

The state as of a timestamp is what ``kept_lines`` would return given only the rows loaded strictly before it. Instead
of recomputing that for every timestamp, each line of each document gets a *validity interval* during which it was
current. Interval starts and ends become events, and a supplier's history is the running total of its prior events.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lead, least, try_divide, zeroifnull

from grantmill.features.documents import precedence_key, with_fingerprint
from grantmill.features.lines import is_claim, is_ineligible, is_sampled
from grantmill.functions.money import euros, sum_cents
from grantmill.functions.tax_numbers import parse_company_id
from grantmill.operators.joins import left_join, union_by_name
from grantmill.operators.keys import FINGERPRINT
from grantmill.operators.ordering import with_running_totals, top_n_per_group
from grantmill.sources.scratch import materialize
from grantmill.vocabulary import (
    LINE_KEY,
    PROJECT_KEY,
    PROJECT_SUPPLIER_KEY,
    SUPPLIER_KEY,
)

_DOCUMENT_KEY = (*PROJECT_KEY, "rank")
_CLAIM_COLUMNS = ("nif_fornecedor", "is_sampled", "is_refused", "desp_eleg")
_COUNT_COLUMNS = ("n_lines", "n_projects", "n_sampled", "n_ineligible")


def build_line_validity_intervals(invoice_lines: DataFrame) -> DataFrame:
    """Return every claim that was ever current, valid from ``since`` (its first load) to ``until``.

    An interval ends when a conflicting claim for the same line is loaded in the same document, or when any row of a
    superseding document is loaded. ``until`` is null for lines that are still current.
    """
    ranked_rows = (
        with_fingerprint(invoice_lines)
        .withColumn("rank", precedence_key())
        .where(col("rank").isNotNull())
    )
    higher_rank_window = (
        Window.partitionBy(*PROJECT_KEY)
        .orderBy(desc("rank"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_loads = ranked_rows.groupBy(*_DOCUMENT_KEY).agg(
        F.min("loaded_at").alias("arrived")
    )
    documents = first_loads.select(
        *_DOCUMENT_KEY, F.min("arrived").over(higher_rank_window).alias("superseded")
    )

    claim_exprs = (
        parse_company_id(col("doc_nif")),
        is_sampled(),
        is_sampled() & is_ineligible(),
        col("desp_eleg"),
    )
    claims = ranked_rows.where(is_claim()).withColumns(
        dict(zip(_CLAIM_COLUMNS, claim_exprs))
    )
    distinct_claims = claims.groupBy(
        *_DOCUMENT_KEY, "n_linha", FINGERPRINT, *_CLAIM_COLUMNS
    ).agg(F.min("loaded_at").alias("since"))
    partition_by = [*_DOCUMENT_KEY, "n_linha"]
    order_by = ["since", FINGERPRINT]
    conflict_time = lead("since").over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    first_claims = (
        top_n_per_group(distinct_claims, partition_by, order_by, 2)
        .withColumn("contradicted", conflict_time)
        .where("place = 1")
    )
    intervals = left_join(first_claims, documents, _DOCUMENT_KEY).withColumn(
        "until", least("contradicted", "superseded")
    )
    return intervals.where("until IS NULL OR since < until").select(
        *LINE_KEY, *_CLAIM_COLUMNS, "since", "until"
    )


def build_supplier_history(invoice_lines: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the supplier's totals before ``first_loaded_at`` for each current line in the stored validity ``intervals``."""
    first_loads = invoice_lines.groupBy(*LINE_KEY).agg(
        F.min("loaded_at").alias("moment")
    )
    current_lines = materialize(
        left_join(
            intervals.where("until IS NULL").select(*LINE_KEY, "nif_fornecedor"),
            first_loads,
            LINE_KEY,
        )
    )

    sign = col("sign")
    boundaries = intervals.selectExpr(
        "*", "stack(2, since, 1, until, -1) AS (moment, sign)"
    ).where("moment IS NOT NULL")
    events = materialize(
        boundaries.groupBy(*PROJECT_SUPPLIER_KEY, "moment").agg(
            F.sum(sign).alias("n_lines"),
            F.sum(sign * col("is_sampled").cast("int")).alias("n_sampled"),
            F.sum(sign * col("is_refused").cast("int")).alias("n_ineligible"),
            sum_cents(sign * col("desp_eleg")).alias("cents"),
        )
    )
    # Union the lines' as-of timestamps with the events so that there is a running total at each of them.
    timeline_key = [*SUPPLIER_KEY, "moment"]
    measures = (*_COUNT_COLUMNS, "cents")
    all_events = union_by_name(
        [
            events,
            _compute_project_count_deltas(events),
            current_lines.select(*timeline_key),
        ],
        allow_missing=True,
    )
    timeline = materialize(
        all_events.groupBy(*timeline_key).agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in measures)
        )
    )
    running_totals = with_running_totals(
        timeline, SUPPLIER_KEY, ["moment"], {name: col(name) for name in measures}
    )
    prior_totals = running_totals.selectExpr(
        *timeline_key,
        *(f"running_{name} - {name} AS {name}_before" for name in measures),
    )
    return left_join(current_lines, prior_totals, timeline_key).select(
        *LINE_KEY,
        "nif_fornecedor",
        col("moment").alias("first_loaded_at"),
        *(f"{name}_before" for name in _COUNT_COLUMNS),
        euros("cents_before").alias("total_desp_eleg_before"),
        try_divide("n_ineligible_before", "n_sampled_before").alias(
            "ineligible_rate_before"
        ),
    )


def _compute_project_count_deltas(events: DataFrame) -> DataFrame:
    """Return ``n_projects`` deltas: 1 when a supplier gains its first line in a project, -1 when it loses its last."""
    line_deltas = events.where("n_lines != 0").select(
        *PROJECT_SUPPLIER_KEY, "moment", "n_lines"
    )
    running_counts = with_running_totals(
        line_deltas, PROJECT_SUPPLIER_KEY, ["moment"], {"lines": col("n_lines")}
    )
    return running_counts.selectExpr(
        *SUPPLIER_KEY,
        "moment",
        "int(running_lines > 0) - int(running_lines > n_lines) AS n_projects",
    )
