"""Reports on suppliers and their invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    max_by,
    struct,
    try_divide,
    when,
    year,
)

from grantmill.features.accounts import build_typed_accounts
from grantmill.features.lines import (
    has_supplier,
    is_ineligible,
    is_sampled,
    refused_amount,
)
from grantmill.functions.dates import read_date
from grantmill.functions.money import euros, sum_cents, sum_money
from grantmill.operators.joins import left_join, match
from grantmill.operators.ordering import with_descending_rank
from grantmill.plans.corrections import load_dated_lines, with_application_columns
from grantmill.plans.lines import read_valid_lines
from grantmill.session import run_concurrently
from grantmill.sources.extracts import Extracts
from grantmill.sources.scratch import materialize
from grantmill.vocabulary import PROJECT_KEY, PROJECT_SUPPLIER_KEY, SUPPLIER_KEY


def materialize_supplier_spend(extracts: Extracts) -> DataFrame:
    """Aggregate eligible spend in ``cents`` per project and supplier, and materialize it for reuse."""
    return materialize(
        read_valid_lines(extracts)
        .groupBy(*PROJECT_SUPPLIER_KEY)
        .agg(sum_cents("desp_eleg").alias("cents"))
    )


def supplier_risk_summary(
    spark: SparkSession, source_dir: str, agency: str | None = None
) -> DataFrame:
    """Rank suppliers by refused spend on their sampled lines, with project and applicant counts and latest accounts."""
    extracts = Extracts(spark, source_dir, agency)
    latest_accounts = (
        build_typed_accounts(extracts["company_accounts"])
        .rows.groupBy("agency", col("nif").alias("nif_fornecedor"))
        .agg(
            F.max("ano").alias("last_ano"), max_by("mscore", "ano").alias("last_mscore")
        )
    )
    supplier_stats = _aggregate_supplier_stats(extracts)
    ranked, latest_accounts = run_concurrently(
        spark,
        lambda: with_descending_rank(
            materialize(supplier_stats), ["agency"], "refused_amount", "refused_rank"
        ),
        lambda: materialize(latest_accounts),
    )
    return left_join(ranked, latest_accounts, SUPPLIER_KEY).select(
        *supplier_stats.columns, "refused_rank", "last_ano", "last_mscore"
    )


def _aggregate_supplier_stats(extracts: Extracts) -> DataFrame:
    per_project = (
        read_valid_lines(extracts)
        .where(has_supplier())
        .groupBy(*PROJECT_SUPPLIER_KEY)
        .agg(
            count("*").alias("n_lines"),
            sum_cents("desp_eleg").alias("claimed"),
            count_if(is_sampled()).alias("n_sampled"),
            count_if(is_sampled() & is_ineligible()).alias("n_ineligible"),
            sum_cents(when(is_sampled(), refused_amount())).alias("refused"),
        )
    )
    return (
        with_application_columns(extracts, per_project, "nif_promotor")
        .groupBy(*SUPPLIER_KEY)
        .agg(
            F.sum("n_lines").alias("n_lines"),
            count("*").alias("n_projects"),
            count_distinct("nif_promotor").alias("n_applicants"),
            euros(F.sum("claimed")).alias("total_desp_eleg"),
            F.sum("n_sampled").alias("n_sampled"),
            F.sum("n_ineligible").alias("n_ineligible"),
            try_divide(F.sum("n_ineligible"), F.sum("n_sampled")).alias(
                "ineligible_rate"
            ),
            euros(F.sum("refused")).alias("refused_amount"),
        )
    )


def project_supplier_concentration(
    spark: SparkSession, source_dir: str, agency: str | None = None
) -> DataFrame:
    """Compute each project's supplier concentration (Herfindahl index) and share of spend with single-project suppliers."""
    spend = materialize_supplier_spend(Extracts(spark, source_dir, agency)).where(
        has_supplier()
    )
    project_counts = spend.groupBy(*SUPPLIER_KEY).agg(count("*").alias("n_projects"))
    amount = col("cents")
    total = F.sum("cents").cast("double")
    exclusive_spend = F.sum(when(col("n_projects") == 1, amount).otherwise(0))
    return (
        left_join(spend.where(amount > 0), project_counts, SUPPLIER_KEY)
        .groupBy(*PROJECT_KEY)
        .agg(
            count("*").alias("n_suppliers"),
            euros(total).alias("total_desp_eleg"),
            F.min(struct(-amount, "nif_fornecedor"))["nif_fornecedor"].alias(
                "top_supplier"
            ),
            (F.max(amount).cast("double") / total).alias("top_share"),
            (F.sum(amount.cast("double") ** 2) / total**2).alias("concentration"),
            (exclusive_spend.cast("double") / total).alias("exclusive_share"),
        )
    )


def double_claimed_invoices(
    spark: SparkSession, source_dir: str, agency: str | None = None
) -> DataFrame:
    """Find invoices claimed in more than one project. An invoice is identified by supplier, date and gross amount."""
    invoices = (
        read_valid_lines(Extracts(spark, source_dir, agency))
        .withColumn("invoice_day", read_date(col("doc_data")).cast("date"))
        .where(has_supplier() & (col("doc_valor") > 0) & col("invoice_day").isNotNull())
        .groupBy(*SUPPLIER_KEY, "invoice_day", "doc_valor")
        .agg(
            count_distinct("n_proj").alias("n_projects"),
            F.min("n_proj").alias("first_proj"),
            F.max("n_proj").alias("last_proj"),
            count("*").alias("n_lines"),
            sum_money("desp_eleg").alias("total_desp_eleg"),
        )
    )
    return invoices.where("n_projects > 1").withColumn(
        "over_claimed", col("total_desp_eleg") > col("doc_valor")
    )


def billing_above_turnover(
    spark: SparkSession, source_dir: str, agency: str | None = None
) -> DataFrame:
    """Find years in which a supplier's net billing to funded projects exceeds the total turnover in its accounts."""
    extracts = Extracts(spark, source_dir, agency)
    turnover = build_typed_accounts(extracts["company_accounts"]).rows.selectExpr(
        "agency", "nif AS nif_fornecedor", "ano", "volume_negocios"
    )
    yearly_billing = (
        load_dated_lines(extracts)
        .groupBy(*SUPPLIER_KEY, year("data_fatura").alias("ano"))
        .agg(
            count_distinct("n_proj").alias("n_projects"),
            count("*").alias("n_lines"),
            sum_money("desp_valor").alias("total_desp_valor"),
        )
    )
    return match(yearly_billing, turnover, [*SUPPLIER_KEY, "ano"]).where(
        "total_desp_valor > volume_negocios"
    )
