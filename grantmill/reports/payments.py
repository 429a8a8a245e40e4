"""Reports on payment requests, invoice-to-payment delays and spend outside the project period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    try_divide,
    when,
    year,
)

from grantmill.features.applications import get_unique_applications
from grantmill.features.derived import payment_delay_days
from grantmill.features.investments import approved_investment
from grantmill.features.lines import has_supplier
from grantmill.features.reviews import request_dates
from grantmill.functions.dates import read_date
from grantmill.functions.money import euros, sum_cents, sum_money
from grantmill.operators.distributions import describe_frequencies
from grantmill.operators.joins import left_join, match
from grantmill.operators.ordering import with_running_totals
from grantmill.plans.corrections import load_dated_lines, load_repaired_lines
from grantmill.plans.lines import read_valid_lines
from grantmill.sources.extracts import Extracts
from grantmill.sources.scratch import materialize
from grantmill.vocabulary import PROJECT_KEY, REQUEST_KEY


def payment_request_summary(
    spark: SparkSession, source_dir: str, agency: str | None = None
) -> DataFrame:
    """Summarise each project's payment requests: amount claimed, cumulative budget use and days since the previous one."""
    extracts = Extracts(spark, source_dir, agency)
    claims = (
        read_valid_lines(extracts)
        .where(col("ppi").isNotNull())
        .groupBy(*REQUEST_KEY)
        .agg(
            count("*").alias("n_lines"),
            count_distinct(when(has_supplier(), col("nif_fornecedor"))).alias(
                "n_suppliers"
            ),
            sum_cents("desp_eleg").alias("cents"),
        )
    )
    dated_claims = left_join(
        claims,
        request_dates(extracts["request_events"]).rows.drop("evt_data"),
        REQUEST_KEY,
    )
    cumulative = with_running_totals(
        dated_claims, PROJECT_KEY, ["ppi"], {"cents": col("cents"), "requests": lit(1)}
    )
    previous_dates = cumulative.selectExpr(
        *PROJECT_KEY,
        "running_requests + 1 AS running_requests",
        "data_ppi AS previous_date",
    )
    budgets = approved_investment(extracts["expense_reviews"]).rows
    return left_join(
        left_join(cumulative, previous_dates, [*PROJECT_KEY, "running_requests"]),
        budgets,
        PROJECT_KEY,
    ).select(
        *REQUEST_KEY,
        "n_lines",
        "n_suppliers",
        euros("cents").alias("total_desp_eleg"),
        euros("running_cents").alias("running_desp_eleg"),
        try_divide(euros("running_cents"), "investimento_elegivel_aprovado").alias(
            "budget_share"
        ),
        "data_ppi",
        datediff("data_ppi", "previous_date").alias("days_since_previous"),
    )


def payment_delay_profile(
    spark: SparkSession, source_dir: str, agency: str | None = None
) -> DataFrame:
    """Profile days from invoice to payment by invoice year, using corrected dates, with exact median and 95th percentile."""
    year_key = ["agency", "ano_fatura"]
    delays = materialize(
        load_repaired_lines(Extracts(spark, source_dir, agency))
        .groupBy(
            "agency",
            year("data_fatura").alias("ano_fatura"),
            payment_delay_days().alias("days"),
        )
        .agg(count("*").alias("n"), count("rule_no").alias("n_repaired"))
    ).where(col("days").isNotNull())
    counts = delays.groupBy(*year_key).agg(
        F.sum("n").alias("n_lines"),
        F.sum("n_repaired").alias("n_repaired"),
        F.sum(when(col("days") < 0, col("n")).otherwise(0)).alias("n_negative"),
    )
    statistics = describe_frequencies(delays, year_key, "days", "n").selectExpr(
        *year_key, "mean_value AS mean_days", "p50 AS median_days", "p95 AS p95_days"
    )
    return left_join(counts, statistics, year_key)


def spend_outside_project_period(
    spark: SparkSession, source_dir: str, agency: str | None = None
) -> DataFrame:
    """Find projects that claim invoices dated before their start or after their end, comparing corrected dates by day."""
    extracts = Extracts(spark, source_dir, agency)
    periods = get_unique_applications(extracts["applications"]).rows.select(
        *PROJECT_KEY,
        *(
            read_date(col(name)).cast("date").alias(name)
            for name in ("dt_inicio", "dt_fim")
        ),
    )
    invoice_date = col("data_fatura").cast("date")
    is_early = invoice_date < col("dt_inicio")
    is_late = invoice_date > col("dt_fim")
    projects = (
        match(load_dated_lines(extracts), periods, PROJECT_KEY)
        .groupBy(*periods.columns)
        .agg(
            count_if(is_early).alias("n_early"),
            sum_money(when(is_early, col("desp_eleg"))).alias("early_amount"),
            count_if(is_late).alias("n_late"),
            sum_money(when(is_late, col("desp_eleg"))).alias("late_amount"),
            sum_money("desp_eleg").alias("total_desp_eleg"),
        )
    )
    return projects.where("n_early > 0 OR n_late > 0")
