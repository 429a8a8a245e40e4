"""Jobs that build one feature row per invoice line from the expense review extracts."""

from functools import partial
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from grantmill.features import investments, lines as rules
from grantmill.features.documents import (
    DOCUMENT_KEY,
    get_current_documents,
    get_current_rows,
)
from grantmill.features.history import (
    build_line_validity_intervals,
    build_supplier_history,
)
from grantmill.features.line_joins import LINE_BUCKET_COLUMNS, PROJECT_BUCKET_COLUMNS
from grantmill.features.reviews import request_dates
from grantmill.operators.encoding import ordinal_encode
from grantmill.operators.guards import SameKeys, UniqueKeysGuard
from grantmill.operators.sieve import apply_bloom_filter
from grantmill.plans.run import LINE_TABLE, Run, RunOptions, resumable
from grantmill.session import run_concurrently
from grantmill.sources.buckets import Buckets
from grantmill.sources.extracts import Extracts
from grantmill.sources.kept_lists import CLOSING_PROJECTS
from grantmill.sources.scratch import materialize
from grantmill.vocabulary import AGENCY_KEY, LINE_KEY, PROJECT_KEY

KEPT_LINES = "kept_lines"
CODED_CATEGORIES = {
    "nif_fornecedor": "supplier_code",
    "doc_pais": "doc_pais_code",
    "poc_conta": "poc_conta_code",
    "cert_sn": "cert_sn_code",
}


def read_valid_lines(extracts: Extracts) -> DataFrame:
    """Read the valid lines without materializing them, for plans that use them once."""
    return rules.kept_lines(extracts["invoice_lines"]).rows


def closing_projects(extracts: Extracts) -> DataFrame:
    """Return the agency's list of closing projects, falling back to projects with a closing review."""
    return extracts.lists.instead_of(
        rules.get_projects_with_closing_review(extracts["expense_reviews"]),
        CLOSING_PROJECTS,
    )


def materialize_valid_lines(extracts: Extracts, *columns: str) -> DataFrame:
    """Materialize the key and the given columns of the valid lines, for plans that reuse them."""
    return materialize(read_valid_lines(extracts).select(*LINE_KEY, *columns))


@resumable
def store_kept_lines(run: Run) -> None:
    """Store the valid lines as the shared input for the standalone jobs of a named run."""
    run.store(KEPT_LINES, read_valid_lines(run.extracts))


def load_input_lines(run: Run) -> DataFrame:
    """Load the valid lines for a standalone job. In a named run, the first job stores them and later jobs reuse them."""
    if run.run_name is None:
        return read_valid_lines(run.extracts)
    store_kept_lines(run)
    return run.load(KEPT_LINES)


def materialize_input_lines(run: Run, *columns: str) -> DataFrame:
    """Select the key and the given columns from ``load_input_lines``, materializing them unless already stored."""
    lines = load_input_lines(run).select(*LINE_KEY, *columns)
    return materialize(lines) if run.run_name is None else lines


def load_validated_lines(run: Run) -> DataFrame:
    """Materialize the valid lines and check for key conflicts."""
    return run.settle("invoice_lines", rules.kept_lines(run.extracts["invoice_lines"]))


def bucketed_lines(run: Run) -> tuple[DataFrame, Buckets]:
    """Return the ``load_validated_lines`` rows and their bucket spec: by project, or by line if that would be skewed.

    A Bloom filter drops nearly all rows of superseded documents at scan time.
    """
    raw_lines = run.extracts["invoice_lines"]
    table = run.table(LINE_TABLE)
    previous_buckets = table.last_write().buckets if table.exists() else None
    document_counts = rules.count_document_rows(raw_lines)
    project_sizes = rules.compute_project_sizes(document_counts)
    n_projects, n_lines = project_sizes.agg(count("*"), F.sum("n_lines")).first()
    raw_lines = apply_bloom_filter(
        raw_lines, get_current_documents(document_counts), DOCUMENT_KEY, n_projects
    )
    buckets = Buckets.holding(
        run.spark, n_lines or 0, PROJECT_BUCKET_COLUMNS
    ).or_earlier(previous_buckets)
    if buckets.are_even_for(project_sizes):
        resolved = rules.kept_lines(buckets.spread(raw_lines), in_place=True)
        return run.settle("invoice_lines", resolved, buckets.materialize), buckets
    lines = run.settle("invoice_lines", rules.kept_lines(raw_lines))
    buckets = Buckets.sized_for(lines, LINE_BUCKET_COLUMNS).or_earlier(previous_buckets)
    return buckets.materialize(lines), buckets


def store_investment(run: Run) -> DataFrame:
    """Check for conflicting review headers and store the approved investments."""
    headers = run.settle(
        "expense_reviews",
        investments.approved_investment(run.extracts["expense_reviews"]),
    )
    return run.store("approved_investment", headers)


def store_items(run: Run) -> DataFrame:
    """Check for key conflicts and store the current investment items."""
    items = run.settle(
        "investment_lines",
        investments.get_current_items(run.extracts["investment_lines"]),
    )
    return run.store("investment_class_groups", items)


def store_line_table(run: Run) -> DataFrame:
    """Store the line features in the buckets that later stages share. Every valid line must occur exactly once."""
    (lines, buckets), investment, items = run_concurrently(
        run.spark,
        partial(bucketed_lines, run),
        partial(
            run.reuse, "approved_investment", ["expense_reviews"], store_investment
        ),
        partial(
            run.reuse, "investment_class_groups", ["investment_lines"], store_items
        ),
    )
    features = rules.build_line_table(
        lines, closing_projects(run.extracts), investment, items, buckets.materialize
    )
    return run.store(
        LINE_TABLE,
        features,
        SameKeys(lines, LINE_KEY),
        UniqueKeysGuard(LINE_KEY),
        buckets=buckets,
    )


def store_request_table(run: Run) -> DataFrame:
    """Check for conflicts among each request's latest events and store the request dates."""
    requests = run.settle(
        "request_events", request_dates(run.extracts["request_events"])
    )
    return run.store("payment_request_table", requests)


def invoice_line_table(
    spark: SparkSession, source_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Store the valid lines with their flags, supplier features, approved investment and expense class."""
    with Run(spark, source_dir, **options) as run:
        return store_line_table(run)


def payment_request_table(
    spark: SparkSession, source_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Store the date of each payment request, taken from its latest workflow event."""
    with Run(spark, source_dir, **options) as run:
        return store_request_table(run)


def current_invoice_lines(
    spark: SparkSession, source_dir: str, agency: str | None = None
) -> DataFrame:
    """Return the distinct rows of each project's current review document, including rows that are not claims."""
    current_rows = get_current_rows(
        Extracts(spark, source_dir, agency)["invoice_lines"]
    )
    return current_rows.select(
        *PROJECT_KEY,
        *(name for name in current_rows.columns if name not in PROJECT_KEY)
    ).distinct()


def approved_investment(
    spark: SparkSession, source_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Store each project's approved eligible investment according to its current document."""
    with Run(spark, source_dir, **options) as run:
        return store_investment(run)


def investment_class_groups(
    spark: SparkSession, source_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Store the current investment items with the expense group mapped from their agency's class codes."""
    with Run(spark, source_dir, **options) as run:
        return store_items(run)


def line_flags(
    spark: SparkSession, source_dir: str, agency: str | None = None
) -> DataFrame:
    """Return each line's sampling, supplier type and closing project flags."""
    extracts = Extracts(spark, source_dir, agency)
    flagged = rules.with_closing_flag(
        rules.with_line_flags(read_valid_lines(extracts)), closing_projects(extracts)
    )
    return flagged.select(*LINE_KEY, "nif_fornecedor", *rules.FLAG_COLUMNS)


def line_supplier_counts(
    spark: SparkSession, source_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """For each line, store its supplier's project count and line counts per request, per project and overall."""
    with Run(spark, source_dir, **options) as run:
        return _store_billing_columns(
            run, "line_supplier_counts", "nif_fornecedor", *rules.COUNT_COLUMNS
        )


def line_spend_shares(
    spark: SparkSession, source_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """For each line, store the eligible spend totals of its project, request and supplier, and their relative shares."""
    with Run(spark, source_dir, **options) as run:
        return _store_billing_columns(
            run, "line_spend_shares", *rules.TOTAL_COLUMNS, *rules.SHARE_COLUMNS
        )


def _store_billing_columns(run: Run, stage: str, *columns: str) -> DataFrame:
    lines = materialize_input_lines(run, "n_doc", "ppi", "nif_fornecedor", "desp_eleg")
    features = rules.with_billing_features(
        lines, rules.build_billing_features(rules.aggregate_billings(lines))
    )
    return run.store(
        stage, features.select(*LINE_KEY, *columns), SameKeys(lines, LINE_KEY)
    )


def supplier_history_features(
    spark: SparkSession, source_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Store point-in-time supplier activity, spend and rejection features as of each line's first load.

    Earlier lines contribute the supplier, amounts and review outcome they had at that time, and only if they were
    valid then. Data loaded at or after that time is excluded to prevent label leakage.
    """
    with Run(spark, source_dir, **options) as run:
        raw_lines = run.extracts["invoice_lines"]
        features = build_supplier_history(
            raw_lines, materialize(build_line_validity_intervals(raw_lines))
        )
        return run.store(
            "supplier_history_features",
            features,
            SameKeys(load_input_lines(run), LINE_KEY),
        )


def category_codes(
    spark: SparkSession, source_dir: str, agency: str | None = None
) -> DataFrame:
    """Ordinal-encode each line's supplier, country, ledger account and certification in sorted order; null is -1."""
    lines = materialize_valid_lines(
        Extracts(spark, source_dir, agency), *CODED_CATEGORIES
    )
    return ordinal_encode(lines, AGENCY_KEY, CODED_CATEGORIES).select(
        *LINE_KEY, *CODED_CATEGORIES.values()
    )
