"""Exact profiles of individual extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from grantmill.features.accounts import build_typed_accounts
from grantmill.operators.distributions import describe_frequencies
from grantmill.operators.joins import left_join
from grantmill.operators.nulls import count_nulls
from grantmill.operators.profiling import LIST_LENGTH, frequency_lists, value_counts
from grantmill.sources.extracts import Extracts
from grantmill.sources.schemas import LONG, TEXT, columns_of_type
from grantmill.sources.scratch import materialize
from grantmill.vocabulary import AGENCY_KEY, RATIOS


def value_frequencies(
    spark: SparkSession,
    source_dir: str,
    agency: str | None = None,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Return the most and least frequent raw values of each code and text column in the invoice extracts."""
    lines = Extracts(spark, source_dir, agency)["invoice_lines"]
    return frequency_lists(
        value_counts(lines, AGENCY_KEY, columns_of_type("invoice_lines", TEXT, LONG)),
        AGENCY_KEY,
        length,
    )


def accounts_ratio_profile(
    spark: SparkSession, source_dir: str, agency: str | None = None
) -> DataFrame:
    """Profile each financial ratio by year: null count, mean, standard deviation, range and exact percentiles."""
    accounts = materialize(
        build_typed_accounts(
            Extracts(spark, source_dir, agency)["company_accounts"]
        ).rows
    )
    year_key = ["agency", "ano"]
    ratio_key = [*year_key, "column_name"]
    null_counts = count_nulls(accounts, year_key, RATIOS).select(
        *ratio_key, expr("n_rows - n_null AS n_filled"), "n_null"
    )
    statistics = describe_frequencies(
        value_counts(accounts, year_key, RATIOS), ratio_key, "value_number", "n_rows"
    )
    return left_join(null_counts, statistics, ratio_key).withColumnRenamed(
        "column_name", "ratio_name"
    )
