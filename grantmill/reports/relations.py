"""Reports on related-party spend between applicants, their consultants and their partners."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, try_divide, when

from grantmill.features.applications import (
    get_partners_as_suppliers,
    get_unique_applications,
)
from grantmill.features.lines import has_supplier
from grantmill.features.reviews import get_approvals
from grantmill.features.supplied import get_annulled_projects
from grantmill.functions.money import euros
from grantmill.operators.joins import left_join, with_match_flag, match
from grantmill.reports.suppliers import materialize_supplier_spend
from grantmill.sources.extracts import Extracts
from grantmill.vocabulary import MISSING_COMPANY_NIF, PROJECT_KEY, PROJECT_SUPPLIER_KEY

CONSULTANT_KEY = ("agency", "nif_consultora")


def consultant_portfolios(
    spark: SparkSession, source_dir: str, agency: str | None = None
) -> DataFrame:
    """Summarise each known consultant's projects: outcomes, total spend, its own billing and the most common supplier."""
    extracts = Extracts(spark, source_dir, agency)
    applications = get_unique_applications(extracts["applications"]).rows
    consultant_projects = applications.where(
        col("nif_consultora") != MISSING_COMPANY_NIF
    ).select(*PROJECT_KEY, "nif_consultora")

    flagged = with_match_flag(
        consultant_projects,
        get_approvals(extracts["application_reviews"]),
        PROJECT_KEY,
        "is_approved",
    )
    flagged = with_match_flag(
        flagged,
        get_annulled_projects(extracts["project_features"]),
        PROJECT_KEY,
        "is_annulled",
    )
    outcomes = flagged.groupBy(*CONSULTANT_KEY).agg(
        count("*").alias("n_projects"),
        count_if("is_approved").alias("n_approved"),
        count_if("is_annulled").alias("n_annulled"),
    )

    by_supplier = (
        match(materialize_supplier_spend(extracts), consultant_projects, PROJECT_KEY)
        .groupBy(*CONSULTANT_KEY, "nif_fornecedor")
        .agg(F.sum("cents").alias("cents"), count("*").alias("n_shared"))
    )
    is_consultant = col("nif_fornecedor") == col("nif_consultora")
    is_third_party = has_supplier() & ~is_consultant
    spend = by_supplier.groupBy(*CONSULTANT_KEY).agg(
        euros(F.sum("cents")).alias("total_desp_eleg"),
        _sum_spend_where(is_consultant).alias("own_desp_eleg"),
        F.min(when(is_third_party, struct(-col("n_shared"), "nif_fornecedor")))[
            "nif_fornecedor"
        ].alias("top_supplier"),
        F.max(when(is_third_party, col("n_shared"))).alias("top_supplier_projects"),
    )
    return left_join(outcomes, spend, CONSULTANT_KEY).fillna(0)


def related_party_spend(
    spark: SparkSession, source_dir: str, agency: str | None = None
) -> DataFrame:
    """Sum each project's spend with its applicant, consultant and partners, and with suppliers that buy from its applicant."""
    extracts = Extracts(spark, source_dir, agency)
    applications = get_unique_applications(extracts["applications"]).rows.select(
        *PROJECT_KEY, "nif_promotor", "nif_consultora"
    )
    spend = match(materialize_supplier_spend(extracts), applications, PROJECT_KEY)

    pair_key = ("agency", "nif_promotor", "nif_fornecedor")
    reversed_pairs = spend.select("agency", "nif_fornecedor", "nif_promotor").toDF(
        *pair_key
    )
    flagged = with_match_flag(spend, reversed_pairs, pair_key, "buys_back")
    partners = get_partners_as_suppliers(extracts["application_details"])
    flagged = with_match_flag(flagged, partners, PROJECT_SUPPLIER_KEY, "is_partner")

    supplier = col("nif_fornecedor")
    is_self = supplier == col("nif_promotor")
    is_consultant = has_supplier() & (supplier == col("nif_consultora"))
    is_partner = col("is_partner")
    is_mutual = col("buys_back") & ~is_self
    totals = flagged.groupBy(*PROJECT_KEY).agg(
        euros(F.sum("cents")).alias("total_desp_eleg"),
        _sum_spend_where(is_self).alias("self_amount"),
        _sum_spend_where(is_consultant).alias("consultant_amount"),
        _sum_spend_where(is_partner).alias("partner_amount"),
        _sum_spend_where(is_mutual).alias("mutual_amount"),
        _sum_spend_where(is_self | is_consultant | is_partner | is_mutual).alias(
            "related_amount"
        ),
    )
    return totals.withColumn(
        "related_share", try_divide("related_amount", "total_desp_eleg")
    )


def _sum_spend_where(condition: Column) -> Column:
    return euros(F.sum(when(condition, col("cents")).otherwise(0)))
