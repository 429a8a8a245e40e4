"""Deduplicate application reviews and payment request events to the latest record per key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from grantmill.functions.dates import read_date
from grantmill.operators.keys import Resolved, resolve_latest_rows
from grantmill.vocabulary import APPROVED_STATUS, PROJECT_KEY, REQUEST_KEY

REVIEW_FEATURES = {
    "parecer": "projs_aprov_prom",
    "pontuacao": "faci_pont",
    "crit_a": "faci_pont_a",
    "crit_b": "faci_pont_b",
    "crit_c": "faci_pont_c",
    "crit_d": "faci_pont_d",
}


def get_approvals(application_reviews: DataFrame) -> DataFrame:
    """Return the reviews with an approved status."""
    return application_reviews.where(col("parecer") == APPROVED_STATUS)


def get_latest_approvals(application_reviews: DataFrame) -> Resolved:
    """Return the scores of each project's latest approval, even if a rejection follows it."""
    latest = resolve_latest_rows(
        get_approvals(application_reviews), PROJECT_KEY, "n_doc"
    )
    return latest.select(
        *(col(source).alias(target) for source, target in REVIEW_FEATURES.items())
    )


def get_request_steps(request_events: DataFrame) -> DataFrame:
    """Return events with non-null request and step numbers, renaming ``n_doc`` to ``ppi`` to match invoice lines."""
    return request_events.withColumnRenamed("n_doc", "ppi").where(
        "ppi IS NOT NULL AND n_linha IS NOT NULL"
    )


def request_dates(request_events: DataFrame) -> Resolved:
    """Return the raw and parsed date of each payment request's last processing step."""
    last_steps = resolve_latest_rows(
        get_request_steps(request_events).drop("loaded_at"), REQUEST_KEY, "n_linha"
    )
    return last_steps.select("evt_data", read_date(col("evt_data")).alias("data_ppi"))
