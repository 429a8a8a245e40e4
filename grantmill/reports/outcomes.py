"""Reports on refusal and annulment rates by segment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from grantmill.features.accounts import (
    APPLICANT,
    build_accounts_features,
    build_typed_accounts,
)
from grantmill.features.applications import (
    build_general_features,
    get_unique_applications,
)
from grantmill.features.investments import get_current_items, with_items
from grantmill.features.lines import (
    is_ineligible,
    is_random_sample,
    is_sampled,
    refused_amount,
)
from grantmill.features.supplied import build_supplied_table
from grantmill.functions.money import euros, sum_cents, sum_money
from grantmill.operators.distributions import describe
from grantmill.operators.joins import left_join, match
from grantmill.plans.lines import read_valid_lines
from grantmill.sources.extracts import Extracts
from grantmill.sources.scratch import materialize
from grantmill.vocabulary import MISSING_CATEGORY, PROJECT_KEY

APPLICANT_PROFILE = (
    "agency",
    "ano_cand",
    "dimensao_emp",
    "emp_menos_3_anos_cand",
    "apresenta_consultora",
)


def ineligibility_by_class(
    spark: SparkSession, source_dir: str, agency: str | None = None
) -> DataFrame:
    """Compute refusal rates of sampled lines by expense group and sample type (random or targeted); subtotals are ``all``."""
    extracts = Extracts(spark, source_dir, agency)
    items = get_current_items(extracts["investment_lines"]).rows
    sampled_lines = with_items(read_valid_lines(extracts).where(is_sampled()), items)
    expense_group = coalesce("classe_grupo", lit(MISSING_CATEGORY)).alias(
        "classe_grupo"
    )
    sample_kind = (
        when(is_random_sample(), "random").otherwise("other").alias("sample_kind")
    )
    per_project = sampled_lines.groupBy(*PROJECT_KEY, expense_group, sample_kind).agg(
        count("*").alias("n_lines"),
        count_if(is_ineligible()).alias("n_ineligible"),
        sum_cents("desp_eleg").alias("claimed"),
        sum_cents(refused_amount()).alias("refused"),
    )
    dimensions = ["agency", "classe_grupo", "sample_kind"]
    grouping_sets = [
        dimensions,
        ["agency", "classe_grupo"],
        ["agency", "sample_kind"],
        ["agency"],
    ]
    totals = per_project.groupingSets(grouping_sets, *dimensions).agg(
        F.sum("n_lines").alias("n_lines"),
        count_distinct("n_proj").alias("n_projects"),
        F.sum("n_ineligible").alias("n_ineligible"),
        (F.sum("n_ineligible") / F.sum("n_lines")).alias("ineligible_rate"),
        euros(F.sum("claimed")).alias("total_desp_eleg"),
        euros(F.sum("refused")).alias("refused_amount"),
    )
    return totals.fillna("all", subset=["classe_grupo", "sample_kind"])


def annulment_rates(
    spark: SparkSession, source_dir: str, agency: str | None = None
) -> DataFrame:
    """Compute annulment rates by application year, company size and age, and use of a consultant."""
    extracts = Extracts(spark, source_dir, agency)
    labels = build_supplied_table(
        extracts["project_features"], "annulments"
    ).rows.where(col("anulado").isin(0, 1))
    features = match(
        labels,
        build_general_features(get_unique_applications(extracts["applications"]).rows),
        PROJECT_KEY,
    )
    accounts = build_typed_accounts(extracts["company_accounts"]).rows
    keep_columns = (*APPLICANT_PROFILE, "anulado", "incentivo")
    projects = materialize(
        build_accounts_features(
            features, keep_columns, accounts, [APPLICANT], ["autonomia_financeira"]
        )
    )

    is_annulled = col("anulado") == 1
    rates = projects.groupBy(*APPLICANT_PROFILE).agg(
        count("*").alias("n_projects"),
        count_if(is_annulled).alias("n_annulled"),
        (count_if(is_annulled) / count("*")).alias("annulled_rate"),
        sum_money(when(is_annulled, col("incentivo"))).alias("annulled_incentivo"),
    )
    autonomy_stats = describe(
        projects, APPLICANT_PROFILE, APPLICANT.column("autonomia_financeira", 1)
    )
    medians = autonomy_stats.select(
        *APPLICANT_PROFILE, col("p50").alias("median_autonomia")
    )
    return left_join(rates, medians, APPLICANT_PROFILE, null_safe=True)
