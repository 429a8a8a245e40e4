"""Streaming alerts on incoming invoice lines, deduplicated so that each is emitted once."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_remove, col, explode, when

from grantmill.features.applications import (
    get_partners_as_suppliers,
    get_unique_applications,
)
from grantmill.features.lines import HOME_COUNTRY, has_supplier, is_claim
from grantmill.functions.dates import read_date
from grantmill.functions.tax_numbers import is_valid, parse_company_id
from grantmill.operators.joins import left_join, with_match_flag
from grantmill.session import run_concurrently
from grantmill.sources.scratch import materialize
from grantmill.streaming.feed import Feed, FeedOptions
from grantmill.streaming.project_log import ProjectLog
from grantmill.vocabulary import LINE_KEY, PROJECT_KEY, PROJECT_SUPPLIER_KEY


def line_alerts(
    claims: DataFrame, projects: DataFrame, partners: DataFrame
) -> DataFrame:
    """Return one row per claim and triggered ``alert_name``."""
    lines = claims.withColumn("nif_fornecedor", parse_company_id(col("doc_nif")))
    enriched_df = with_match_flag(
        left_join(lines, projects, PROJECT_KEY),
        partners,
        PROJECT_SUPPLIER_KEY,
        "is_partner",
    )
    supplier = col("nif_fornecedor")
    conditions = {
        "no_application": col("nif_consultora").isNull(),
        "invalid_supplier": (col("doc_pais") == HOME_COUNTRY) & ~is_valid(supplier),
        "supplier_is_consultant": has_supplier() & (supplier == col("nif_consultora")),
        "supplier_is_partner": col("is_partner"),
        "before_project": read_date(col("doc_data")) < col("project_start"),
    }
    triggered = array_remove(
        array(
            *(
                when(condition, name).otherwise("")
                for name, condition in conditions.items()
            )
        ),
        "",
    )
    return enriched_df.select(*LINE_KEY, explode(triggered).alias("alert_name"))


def stream_line_alerts(
    spark: SparkSession, source_dir: str, **options: Unpack[FeedOptions]
) -> DataFrame:
    """Check each incoming claim against a snapshot of the applications and partners taken at job start."""
    feed = Feed(spark, source_dir, "line_alerts", **options)
    applications = get_unique_applications(feed.extracts["applications"]).rows
    project_start = read_date(col("dt_inicio")).alias("project_start")
    projects, partners = run_concurrently(
        spark,
        lambda: materialize(
            applications.select(*PROJECT_KEY, "nif_consultora", project_start)
        ),
        lambda: materialize(
            get_partners_as_suppliers(feed.extracts["application_details"])
        ),
    )
    claims = (
        feed.stream("invoice_lines")
        .where(is_claim())
        .select(*LINE_KEY, "doc_nif", "doc_pais", "doc_data")
    )
    alert_log = ProjectLog(feed.folder / "alerts")

    def get_new_alerts(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return alert_log.unseen(line_alerts(batch_df.distinct(), projects, partners))

    return feed.follow(claims, alert_log, get_new_alerts)
