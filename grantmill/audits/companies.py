"""Company audits: tax number validity and annual accounts coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from grantmill.features.accounts import (
    LINE_ROLES,
    explode_by_role,
    with_available_lag_years,
)
from grantmill.features.applications import filter_by_topic
from grantmill.functions.tax_numbers import is_valid, read_tax_number, valid_kind
from grantmill.operators.joins import union_by_name
from grantmill.plans.accounts import materialize_lines_and_accounts
from grantmill.plans.lines import read_valid_lines
from grantmill.sources.extracts import Extracts
from grantmill.vocabulary import (
    AGENCY_KEY,
    COMPANY_KEY,
    MISSING_COMPANY_NIF,
    PROJECT_KEY,
)


def tax_number_register(
    spark: SparkSession, source_dir: str, agency: str | None = None
) -> DataFrame:
    """List every tax number in the extracts with its validity, type and project count per role."""
    extracts = Extracts(spark, source_dir, agency)
    role_sources = {
        "as_applicant": (extracts["applications"], "nif_promotor"),
        "as_consultant": (extracts["applications"], "nif_consultora"),
        "as_partner": (
            filter_by_topic(extracts["application_details"], "socio"),
            "nif",
        ),
        "as_supplier": (extracts["invoice_lines"], "doc_nif"),
    }
    occurrences = union_by_name(
        df.select(
            *PROJECT_KEY,
            read_tax_number(col(column)).alias("nif"),
            lit(role).alias("role"),
        )
        for role, (df, column) in role_sources.items()
    )
    count_exprs = (count_if(col("role") == role).alias(role) for role in role_sources)
    role_counts = (
        occurrences.where(col("nif").isNotNull())
        .distinct()
        .groupBy(*COMPANY_KEY)
        .agg(*count_exprs)
    )
    nif = col("nif")
    return role_counts.select(
        *COMPANY_KEY,
        is_valid(nif).alias("is_valid"),
        valid_kind(nif).alias("nif_kind"),
        *role_sources,
    )


def accounts_coverage(
    spark: SparkSession, source_dir: str, agency: str | None = None
) -> DataFrame:
    """Count the lines and companies missing the accounts required for features, by role and reference year."""
    extracts = Extracts(spark, source_dir, agency)
    lines, accounts = materialize_lines_and_accounts(
        extracts, read_valid_lines(extracts)
    )
    line_counts = (
        explode_by_role(lines, AGENCY_KEY, LINE_ROLES)
        .groupBy(*COMPANY_KEY, "role_name", "ano")
        .count()
    )
    is_company = col("nif") != MISSING_COMPANY_NIF
    missing_t1 = col("ano_t1").isNull()
    missing_t2 = col("ano_t2").isNull()
    missing_conditions = {
        "missing_t1": missing_t1,
        "missing_t2": missing_t2,
        "missing_both": missing_t1 & missing_t2,
    }
    return (
        with_available_lag_years(line_counts, accounts)
        .groupBy("agency", "role_name", col("ano").alias("ref_ano"))
        .agg(
            F.sum("count").alias("n_lines"),
            count_if(is_company).alias("n_companies"),
            *(
                F.sum(when(is_missing, col("count")).otherwise(0)).alias(name)
                for name, is_missing in missing_conditions.items()
            ),
            count_if(is_company & (missing_t1 | missing_t2)).alias("companies_missing"),
        )
    )
