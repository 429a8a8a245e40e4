"""Filter and deduplicate invoice lines, and build their base features before other tables are joined."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from grantmill.features.documents import (
    DOCUMENT_KEY,
    get_current_rows,
    with_fingerprint,
)
from grantmill.features.investments import with_items
from grantmill.features.line_joins import (
    join_within_project,
    join_on_line_key,
    with_lookup_columns,
)
from grantmill.functions.flags import flag, flag_or_null
from grantmill.functions.money import to_euros, exact_sum, merge_exact_sums
from grantmill.functions.tax_numbers import parse_company_id, valid_kind
from grantmill.operators.joins import left_join, with_match_flag
from grantmill.operators.keys import Resolved, deduplicate_rows
from grantmill.operators.pairs import find_first_companions
from grantmill.sources.scratch import materialize
from grantmill.vocabulary import (
    AGENCY_KEY,
    CLAIMED_AMOUNT_COLUMNS,
    CLOSING_FAMILY,
    LINE_KEY,
    LINE_DATE_STRING_COLUMNS,
    MISSING_COMPANY_NIF,
    PROJECT_KEY,
    PROJECT_SUPPLIER_KEY,
    REQUEST_KEY,
    SUPPLIER_KEY,
)

# Document types that claim an expense, the code for a voided line, and the reason code for a random sample.
CLAIM_TYPES = ("FT", "VE", "CL")
VOIDED = "X"
RANDOM_SAMPLE = "A"

# Review verdicts that mark a line as rejected or doubtful.
REJECTION_VERDICTS = ("N", "?")

# The domestic country code, and the placeholders that exports use for a missing country.
HOME_COUNTRY = "PT"
MISSING_COUNTRY_VALUES = ("", "nan", "<NA>")

SAMPLING_FLAGS = ("em_amostra", "amostra_aleatoria", "amostra_outra_razao")
FLAG_COLUMNS = (
    *SAMPLING_FLAGS,
    "fornec_pt",
    "nif_fornec_valido",
    "tipo_fornec_singular",
    "tipo_fornec_estrangeiro",
    "tipo_fornec_coletivo",
    "tipo_fornec_outro",
    "em_encerramento",
)
COUNT_COLUMNS = (
    "num_rubricas_fornec",
    "num_rubricas_fornec_proj",
    "num_rubricas_fornec_ppi",
    "projs_fornc_fornece",
    "fornc_so_fornece_este_proj",
)
TOTAL_COLUMNS = (
    "total_desp_eleg_proj",
    "total_desp_eleg_ppi",
    "total_desp_eleg_fornc_proj",
    "total_desp_eleg_fornc_ppi",
    "total_desp_eleg_fornc",
)
SHARE_COLUMNS = (
    "contrib_fornc_desp_proj",
    "contrib_fornc_desp_ppi",
    "contrib_rubrica_ppi",
)
LINE_TABLE_COLUMNS = (
    *LINE_KEY,
    *("n_doc", "ppi", "n_ordem"),
    *LINE_DATE_STRING_COLUMNS,
    *CLAIMED_AMOUNT_COLUMNS,
    *(
        "pg_valor_doc",
        "poc_conta",
        "cert_sn",
        "an_eleg_e",
        "an_eleg_v",
        "nif_fornecedor",
    ),
    *FLAG_COLUMNS,
    *COUNT_COLUMNS,
    *TOTAL_COLUMNS,
    *SHARE_COLUMNS,
    *(
        "pares_fornc_dif_projs",
        "investimento_elegivel_aprovado",
        "classe",
        "classe_grupo",
    ),
)

# The finest aggregation grain: one supplier in one payment request.
_BILLING_KEY = (*REQUEST_KEY, "n_doc", "nif_fornecedor")


def is_claim() -> Column:
    """Return whether the row is a numbered line that claims an expense and has not been voided."""
    return (
        col("tipo").isin(*CLAIM_TYPES)
        & ~col("c_an").eqNullSafe(VOIDED)
        & col("n_linha").isNotNull()
    )


def is_sampled() -> Column:
    """Return whether the line was sampled for review."""
    return col("amostra").isNotNull() | col("an_vd_v").isNotNull()


def is_random_sample() -> Column:
    """Return whether the line was sampled at random rather than for a specific reason."""
    return col("an_vd_v").eqNullSafe(RANDOM_SAMPLE)


def is_ineligible() -> Column:
    """Return whether less was accepted than claimed, or the accepted amount is null and the line has a rejection verdict."""
    claimed = col("desp_eleg")
    accepted = col("an_eleg_v")
    is_rejected = claimed.isNotNull() & col("an_eleg_e").isin(*REJECTION_VERDICTS)
    return coalesce(
        when(accepted.isNull(), is_rejected).otherwise(claimed > accepted), lit(False)
    )


def refused_amount() -> Column:
    """Return the claimed amount minus the accepted amount for ineligible lines, and null otherwise."""
    return when(is_ineligible(), col("desp_eleg") - coalesce("an_eleg_v", lit(0.0)))


def has_supplier() -> Column:
    """Return whether the line has a supplier tax number."""
    return col("nif_fornecedor") != MISSING_COMPANY_NIF


def count_document_rows(invoice_lines: DataFrame) -> DataFrame:
    """Compute and materialize the row ``count`` of each document."""
    return materialize(invoice_lines.groupBy(*DOCUMENT_KEY).count())


def compute_project_sizes(documents: DataFrame) -> DataFrame:
    """Roll up ``count_document_rows`` by project: ``n_rows`` across all documents and ``n_lines`` in the largest."""
    return documents.groupBy(*PROJECT_KEY).agg(
        F.sum("count").alias("n_rows"), F.max("count").alias("n_lines")
    )


def kept_lines(invoice_lines: DataFrame, *, in_place: bool = False) -> Resolved:
    """Return the claims in each project's current document, deduplicated by line, with the supplier ``nif_fornecedor``."""
    claims = get_current_rows(with_fingerprint(invoice_lines), in_place=in_place).where(
        is_claim()
    )
    return deduplicate_rows(claims, LINE_KEY).with_column(
        "nif_fornecedor", parse_company_id(col("doc_nif"))
    )


def with_line_flags(lines: DataFrame) -> DataFrame:
    """Add the sampling and supplier type flags."""
    conditions = is_sampled(), is_random_sample(), is_sampled() & ~is_random_sample()
    return with_supplier_flags(
        lines.withColumns(dict(zip(SAMPLING_FLAGS, map(flag, conditions))))
    )


def with_supplier_flags(lines: DataFrame) -> DataFrame:
    """Add the supplier type flags.

    Foreign suppliers are identified by country, not tax number. Their numbers cannot be checked and are treated as valid.
    """
    country = col("doc_pais")
    kind = col("supplier_kind")
    is_domestic = when(~country.isin(*MISSING_COUNTRY_VALUES), country == HOME_COUNTRY)
    flags = {
        "fornec_pt": flag_or_null(is_domestic),
        "nif_fornec_valido": flag(kind.isNotNull() | ~is_domestic),
        "tipo_fornec_estrangeiro": flag_or_null(~is_domestic),
        **{
            f"tipo_fornec_{name}": flag(kind == name)
            for name in ("singular", "coletivo", "outro")
        },
    }
    classified = lines.withColumn("supplier_kind", valid_kind(col("nif_fornecedor")))
    return classified.withColumns(flags).drop("supplier_kind")


def get_projects_with_closing_review(expense_reviews: DataFrame) -> DataFrame:
    """Return the projects with any closing review, even if it is not the current document."""
    return expense_reviews.where(col("familia") == CLOSING_FAMILY).select(*PROJECT_KEY)


def with_closing_flag(rows: DataFrame, closing_projects: DataFrame) -> DataFrame:
    """Add a flag for whether the row's project is in ``closing_projects``."""
    flagged = with_match_flag(rows, closing_projects, PROJECT_KEY, "em_encerramento")
    return flagged.withColumn("em_encerramento", flag(col("em_encerramento")))


def aggregate_billings(
    lines: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Aggregate line count and eligible spend per supplier and request, materialized for reuse by the rollups."""
    return materialize_fn(
        lines.groupBy(*_BILLING_KEY).agg(
            count("*").alias("n"), exact_sum("desp_eleg").alias("cents")
        )
    )


def build_billing_features(
    billings: DataFrame, supplier_features: DataFrame | None = None
) -> DataFrame:
    """Add request, project and supplier line counts and spend to each row from ``aggregate_billings``.

    Each coarser total is rolled up from the finer one and joined to it first, so the billings are shuffled only twice.
    The columns of ``supplier_features`` are joined through the supplier totals.
    """
    n_lines = F.sum("n")
    cents = merge_exact_sums("cents")
    request_totals = billings.groupBy(*REQUEST_KEY).agg(cents.alias("cents"))
    project_totals = request_totals.groupBy(*PROJECT_KEY).agg(
        to_euros(cents).alias("total_desp_eleg_proj")
    )
    project_supplier_totals = billings.groupBy(*PROJECT_SUPPLIER_KEY).agg(
        n_lines.alias("n"), cents.alias("cents")
    )
    supplier_totals = project_supplier_totals.groupBy(*SUPPLIER_KEY).agg(
        n_lines.alias("num_rubricas_fornec"),
        to_euros(cents).alias("total_desp_eleg_fornc"),
        count("*").alias("projs_fornc_fornece"),
    )
    if supplier_features is not None:
        supplier_totals = left_join(supplier_totals, supplier_features, SUPPLIER_KEY)
    has_request = col("ppi").isNotNull()
    spend = to_euros(col("cents"))
    request_features = request_totals.select(
        *REQUEST_KEY, when(has_request, spend).alias("total_desp_eleg_ppi")
    )
    project_supplier_features = project_supplier_totals.select(
        *PROJECT_SUPPLIER_KEY,
        col("n").alias("num_rubricas_fornec_proj"),
        spend.alias("total_desp_eleg_fornc_proj"),
    )
    features = billings.select(
        *_BILLING_KEY,
        when(has_request, col("n")).alias("num_rubricas_fornec_ppi"),
        when(has_request, spend).alias("total_desp_eleg_fornc_ppi"),
    )
    features = join_within_project(
        features,
        join_within_project(request_features, project_totals, PROJECT_KEY),
        REQUEST_KEY,
        null_safe=True,
    )
    features = join_within_project(
        features,
        left_join(project_supplier_features, supplier_totals, SUPPLIER_KEY),
        PROJECT_SUPPLIER_KEY,
    )
    return features.withColumns(
        {
            "fornc_so_fornece_este_proj": flag(col("projs_fornc_fornece") == 1),
            "contrib_fornc_desp_proj": try_divide(
                "total_desp_eleg_fornc_proj", "total_desp_eleg_proj"
            ),
            "contrib_fornc_desp_ppi": try_divide(
                "total_desp_eleg_fornc_ppi", "total_desp_eleg_ppi"
            ),
        }
    )


def with_billing_features(lines: DataFrame, billing_features: DataFrame) -> DataFrame:
    """Join the output of ``build_billing_features`` to the lines and add each line's share of its request's spend."""
    joined = join_within_project(lines, billing_features, _BILLING_KEY, null_safe=True)
    return joined.withColumn(
        "contrib_rubrica_ppi", try_divide("desp_eleg", "total_desp_eleg_ppi")
    )


def get_supplier_memberships(lines: DataFrame) -> DataFrame:
    """Return distinct project-supplier pairs in the ``group``/``member`` schema that the pair operators expect."""
    return lines.select(
        "agency", col("n_proj").alias("group"), col("nif_fornecedor").alias("member")
    ).distinct()


def build_first_cooccurrence_flags(memberships: DataFrame) -> DataFrame:
    """Flag whether each supplier shares more than one project with its first co-occurring supplier."""
    return find_first_companions(memberships, AGENCY_KEY).select(
        "agency",
        col("member").alias("nif_fornecedor"),
        "first_companion",
        flag(col("n_shared") > 1).alias("pares_fornc_dif_projs"),
    )


def build_line_table(
    lines: DataFrame,
    closing_projects: DataFrame,
    investment: DataFrame,
    items: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add all base features to the output of ``kept_lines``.

    Lookups are combined at the grain of the billings, which ``materialize_fn`` stores, and joined to a narrow
    projection of the lines. Bucketed lines are not shuffled.
    """
    billings = aggregate_billings(lines, materialize_fn)
    billing_features = build_billing_features(
        billings, build_first_cooccurrence_flags(get_supplier_memberships(billings))
    )
    billing_features = left_join(
        with_closing_flag(billing_features, closing_projects),
        investment,
        (*PROJECT_KEY, "n_doc"),
    )
    lookup_columns = ("n_doc", "ppi", "n_ordem", "nif_fornecedor", "desp_eleg")
    line_features = with_billing_features(
        with_items(lines.select(*LINE_KEY, *lookup_columns), items), billing_features
    ).drop(*lookup_columns)
    return with_line_flags(join_on_line_key(lines, line_features)).select(
        *LINE_TABLE_COLUMNS
    )


def merge_tables(
    lines: DataFrame, requests: DataFrame, reviews: DataFrame, applications: DataFrame
) -> DataFrame:
    """Join each line to its request's date string and its project's review and application."""
    project_reviews = join_within_project(
        lines.select(*PROJECT_KEY).distinct(), reviews, PROJECT_KEY
    )
    projects = join_within_project(project_reviews, applications, PROJECT_KEY)
    request_dates = requests.select(*REQUEST_KEY, "evt_data")
    return with_lookup_columns(
        lines,
        REQUEST_KEY,
        lambda keys: join_within_project(
            left_join(keys, request_dates, REQUEST_KEY), projects, PROJECT_KEY
        ),
    )
