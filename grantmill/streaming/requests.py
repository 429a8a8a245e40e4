"""Streaming jobs over payment requests and their processing steps."""

from datetime import datetime, timedelta
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_sub,
    explode,
    floor,
    lit,
    sequence,
    weekday,
    when,
)

from grantmill.features.documents import has_valid_document_number
from grantmill.features.reviews import get_request_steps
from grantmill.functions.dates import read_date, seconds_between
from grantmill.operators.joins import match
from grantmill.sources.change_log import BATCH_COLUMN
from grantmill.streaming.feed import Feed, FeedOptions
from grantmill.streaming.project_log import ProjectLog
from grantmill.vocabulary import INTERIM_FAMILY, REQUEST_KEY

# An event is late if it is first ingested more than this long after its event time.
LATENESS_THRESHOLD = timedelta(days=14)

# A review matches a processing step if their ingestion times are at most this far apart.
MATCH_WINDOW = timedelta(days=90)

_SPAN_KEY = (*REQUEST_KEY, "review_doc", "step_no", "period")


def stream_request_dates(
    spark: SparkSession, source_dir: str, **options: Unpack[FeedOptions]
) -> DataFrame:
    """Maintain each request's step count, last step and date. A lower step number never overwrites a higher one."""
    feed = Feed(spark, source_dir, "request_dates", **options)
    # Each event yields two facts: that its step exists, and its date text. Deduplicating the facts lets simple
    # aggregates count distinct steps and detect conflicting texts, without storing a set per request.
    facts = get_request_steps(feed.stream("request_events")).selectExpr(
        *REQUEST_KEY,
        "n_linha",
        "stack(2, 1, cast(NULL AS string), 0, evt_data) AS (n_steps, text)",
    )
    fact_log = ProjectLog(feed.folder / "facts")

    def compute_progress(batch_df: DataFrame, batch_id: int) -> DataFrame:
        # The two struct orderings select the maximum and minimum text of the last step.
        return _combine_progress(
            fact_log.first_sightings(batch_df, batch_id).selectExpr(
                *REQUEST_KEY,
                "n_steps",
                "if(n_steps = 0, struct(n_linha AS step, text), NULL) AS greatest",
                "if(n_steps = 0, struct(~n_linha AS step, text), NULL) AS least",
                f"{batch_id} AS {BATCH_COLUMN}",
            )
        )

    requests = feed.follow(
        facts, ProjectLog(feed.folder / "requests", _combine_progress), compute_progress
    )
    texts_match = col("greatest.text").eqNullSafe(col("least.text"))
    return requests.select(
        *REQUEST_KEY,
        "n_steps",
        col("greatest.step").alias("last_step"),
        (~texts_match).alias("is_clash"),
        when(texts_match, read_date(col("greatest.text"))).alias("data_ppi"),
    )


def _combine_progress(progress: DataFrame) -> DataFrame:
    return progress.groupBy(*REQUEST_KEY).agg(
        F.sum("n_steps").alias("n_steps"),
        F.max("greatest").alias("greatest"),
        F.min("least").alias("least"),
        F.max(BATCH_COLUMN).alias(BATCH_COLUMN),
    )


def stream_request_activity(
    spark: SparkSession, source_dir: str, **options: Unpack[FeedOptions]
) -> DataFrame:
    """Count total and late-arriving processing steps per agency and event-time week."""
    feed = Feed(spark, source_dir, "request_activity", **options)
    events = get_request_steps(feed.stream("request_events")).withColumn(
        "happened", read_date(col("evt_data"))
    )
    # An event is late only if none of its deliveries was on time, and the on-time one may be processed last.
    deliveries = events.where(col("happened").isNotNull()).withColumn(
        "fact", explode(lit(["seen", "on_time"]))
    )
    is_seen = col("fact") == "seen"
    is_valid_fact = is_seen | (
        col("loaded_at") <= col("happened") + lit(LATENESS_THRESHOLD)
    )
    facts = deliveries.where(is_valid_fact).select(
        *REQUEST_KEY, "n_linha", "happened", "fact"
    )
    fact_log = ProjectLog(feed.folder / "facts")

    def compute_weekly_deltas(batch_df: DataFrame, batch_id: int) -> DataFrame:
        new_facts = fact_log.first_sightings(batch_df, batch_id)
        event_date = col("happened").cast("date")
        return new_facts.groupBy(
            "agency", date_sub(event_date, weekday(event_date)).alias("week_start")
        ).agg(
            count_if(is_seen).alias("n_events"),
            (count_if(is_seen) - count_if(~is_seen)).alias("n_late"),
        )

    weekly_totals = feed.totals_table("weeks", ["agency", "week_start"])
    return feed.follow(facts, weekly_totals, compute_weekly_deltas)


def stream_reviews_with_requests(
    spark: SparkSession, source_dir: str, **options: Unpack[FeedOptions]
) -> DataFrame:
    """Join each interim review to the processing steps of its requests, regardless of arrival order.

    A row-level join of the two streams would pair every line of a request with every delivery of its steps.
    Both sides are first aggregated into *spans*: the first and last ingestion time of a review or step within a
    window-sized time bucket. Two spans are within the window if and only if a pair of their deliveries is.
    """
    feed = Feed(spark, source_dir, "reviews_with_requests", **options)
    is_review = (
        (col("familia") == INTERIM_FAMILY)
        & has_valid_document_number()
        & col("ppi").isNotNull()
    )
    reviews = (
        feed.stream("invoice_lines")
        .where(is_review)
        .selectExpr(*REQUEST_KEY, "n_doc AS review_doc", "loaded_at")
    )
    steps = get_request_steps(feed.stream("request_events")).selectExpr(
        *REQUEST_KEY, "n_linha AS step_no", "loaded_at"
    )
    span_log = ProjectLog(feed.folder / "spans", _merge_spans)
    match_log = ProjectLog(feed.folder / "matches")

    def find_new_matches(batch_df: DataFrame, batch_id: int) -> DataFrame:
        span_log.append(_build_spans(batch_df), batch_id)
        new_spans = span_log.last_changes()
        all_spans = span_log.for_last_changed_projects()
        old_spans = all_spans.where(col(BATCH_COLUMN) < batch_id)
        return match_log.unseen(
            _match_spans(new_spans, all_spans).unionByName(
                _match_spans(old_spans, new_spans)
            )
        )

    return feed.follow(
        reviews.unionByName(steps, allowMissingColumns=True),
        match_log,
        find_new_matches,
    )


def _build_spans(deliveries: DataFrame) -> DataFrame:
    elapsed_seconds = seconds_between(
        lit(datetime.min.isoformat()).cast("timestamp_ntz"), col("loaded_at")
    )
    return (
        deliveries.withColumn(
            "period", floor(elapsed_seconds / MATCH_WINDOW.total_seconds())
        )
        .groupBy(*_SPAN_KEY)
        .agg(F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last"))
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*_SPAN_KEY).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max(BATCH_COLUMN).alias(BATCH_COLUMN),
    )


def _match_spans(review_spans: DataFrame, step_spans: DataFrame) -> DataFrame:
    reviews = review_spans.where(col("review_doc").isNotNull()).select(
        *REQUEST_KEY,
        "review_doc",
        explode(sequence(col("period") - 1, col("period") + 1)).alias("period"),
        (col("first") - lit(MATCH_WINDOW)).alias("opens"),
        (col("last") + lit(MATCH_WINDOW)).alias("closes"),
    )
    steps = step_spans.where(col("step_no").isNotNull()).select(
        *REQUEST_KEY, "step_no", "period", "first", "last"
    )
    matched = match(reviews, steps, [*REQUEST_KEY, "period"]).where(
        "first <= closes AND last >= opens"
    )
    return matched.select("agency", "n_proj", "review_doc", "ppi", "step_no")
