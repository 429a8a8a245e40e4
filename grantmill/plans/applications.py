"""Jobs that transform the application extracts into one feature row per project."""

from functools import partial
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from grantmill.features import applications as form
from grantmill.features.indicators import TOPICS, Indicators, get_indicator_columns
from grantmill.features.reviews import get_latest_approvals
from grantmill.functions.names import label_of, quoted
from grantmill.operators.encoding import flags_by_label, active_labels
from grantmill.operators.guards import UniqueKeysGuard
from grantmill.plans.run import Run, RunOptions
from grantmill.session import run_concurrently
from grantmill.sources.extracts import Extracts
from grantmill.vocabulary import PROJECT_KEY


def load_validated_main_activity(run: Run) -> DataFrame:
    """Return each project's main activity, after checking for unmapped codes."""
    codes_df = form.get_main_activity_codes(
        run.extracts["application_details"], run.extracts["lookup_lists"]
    )
    run.check("unmapped_activity_codes", form.find_unmapped_codes(codes_df))
    return form.main_activity(codes_df)


def store_indicators(run: Run) -> DataFrame:
    """Write one wide indicator table per agency and topic."""
    details_df = run.extracts["application_details"]
    wide_tables = Indicators.found_in(details_df).wide_tables(details_df)
    common_cols_df = details_df.select("agency", "topico", "n_proj")
    return run.store_parts(
        "application_indicators",
        wide_tables,
        ("agency", "topico"),
        common_cols_df.schema,
    )


def indicator_owners(run: Run) -> dict[str, list[str]]:
    """Map the exact label of each stored indicator to the agencies that have it."""
    agencies_by_label: dict[str, list[str]] = {}
    for (agency, _), partition_df in (
        run.table("application_indicators").read_parts().items()
    ):
        for name in get_indicator_columns(partition_df.columns):
            agencies_by_label.setdefault(label_of(name), []).append(agency)
    return agencies_by_label


def store_general_features(run: Run) -> DataFrame:
    """Write the general application features, after checking for projects with multiple applications."""
    applications_df = run.settle(
        "applications", form.get_unique_applications(run.extracts["applications"])
    )
    return run.store(
        "application_general_features", form.build_general_features(applications_df)
    )


def store_application_table(run: Run) -> DataFrame:
    """Write each feature table, then join and write them for every project with exactly one application."""
    details_df = run.extracts["application_details"]
    feature_tables = {
        "funding_mix": form.funding_mix(run.extracts["funding_lines"]),
        "main_activity": load_validated_main_activity(run),
        "partner_features": form.partner_features(details_df),
        "foreign_sales_flag": form.foreign_sales_flag(details_df),
    }
    write_tasks = (partial(run.store, *item) for item in feature_tables.items())
    indicators_df, applications_df, *feature_dfs = run_concurrently(
        run.spark,
        partial(store_indicators, run),
        partial(store_general_features, run),
        *write_tasks
    )
    for topic in TOPICS:
        feature_dfs.append(
            form.filter_by_topic(indicators_df, topic).select(
                *PROJECT_KEY,
                *map(quoted, get_indicator_columns(indicators_df.columns, [topic]))
            )
        )
    # Every input has one row per project, so there is no key skew and regular joins can reuse one partitioning.
    for feature_df in feature_dfs:
        applications_df = applications_df.join(feature_df, list(PROJECT_KEY), "left")
    return run.store("application_table", applications_df, UniqueKeysGuard(PROJECT_KEY))


def store_review_table(run: Run) -> DataFrame:
    """Write the latest approvals, after checking for conflicting ones."""
    reviews_df = run.settle(
        "application_reviews", get_latest_approvals(run.extracts["application_reviews"])
    )
    return run.store("application_review_table", reviews_df)


def application_table(
    spark: SparkSession, source_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Write one feature row per project with a column per indicator. The result lists the active indicators instead."""
    with Run(spark, source_dir, **options) as run:
        applications_df = store_application_table(run)
    indicator_cols = get_indicator_columns(applications_df.columns)
    return applications_df.withColumn("indicators", active_labels(indicator_cols)).drop(
        *indicator_cols
    )


def application_general_features(
    spark: SparkSession, source_dir: str, agency: str | None = None
) -> DataFrame:
    """Return tax number checks, company size, locations and company age for projects with exactly one application."""
    return form.build_general_features(
        form.get_unique_applications(
            Extracts(spark, source_dir, agency)["applications"]
        ).rows
    )


def project_regions(
    spark: SparkSession, source_dir: str, agency: str | None = None
) -> DataFrame:
    """Return the regions of each project's two municipalities, using the manually maintained lookup list."""
    extracts = Extracts(spark, source_dir, agency)
    return form.build_region_features(
        form.get_unique_applications(extracts["applications"]).rows,
        extracts["lookup_lists"],
    )


def funding_mix(
    spark: SparkSession, source_dir: str, agency: str | None = None
) -> DataFrame:
    """Return the percentage of each project's financing that comes from own capital, self-financing and loans."""
    return form.funding_mix(Extracts(spark, source_dir, agency)["funding_lines"])


def main_activity(
    spark: SparkSession, source_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Write each project's main activity group, classified as industry or services. Unmapped codes are reported."""
    with Run(spark, source_dir, **options) as run:
        return run.store("main_activity", load_validated_main_activity(run))


def partner_features(
    spark: SparkSession, source_dir: str, agency: str | None = None
) -> DataFrame:
    """Return each project's partner count and whether any of its partners is also involved in other projects."""
    return form.partner_features(
        Extracts(spark, source_dir, agency)["application_details"]
    )


def foreign_sales_flag(
    spark: SparkSession, source_dir: str, agency: str | None = None
) -> DataFrame:
    """Whether each project's applicant sold abroad before the project."""
    return form.foreign_sales_flag(
        Extracts(spark, source_dir, agency)["application_details"]
    )


def application_indicators(
    spark: SparkSession, source_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Write typologies and priority domains as 0/1 columns; return them unpivoted, one row per project and column."""
    with Run(spark, source_dir, **options) as run:
        indicators_df = store_indicators(run)
    exploded_flags = explode(
        flags_by_label(get_indicator_columns(indicators_df.columns))
    ).alias("column_name", "flag")
    return indicators_df.select(*PROJECT_KEY, exploded_flags).where(
        col("flag").isNotNull()
    )


def application_review_table(
    spark: SparkSession, source_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Write the scores of each project's latest approving review."""
    with Run(spark, source_dir, **options) as run:
        return store_review_table(run)
