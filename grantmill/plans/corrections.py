"""Standalone corrections of the valid invoice lines, each reading only the extracts it needs."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from grantmill.features import corrections as rules
from grantmill.features.accounts import build_typed_accounts
from grantmill.features.applications import get_unique_applications
from grantmill.features.investments import get_current_items, with_items
from grantmill.features.readability import PARSE_ERRORS_COLUMN, explode_parse_errors
from grantmill.features.reviews import request_dates
from grantmill.operators.guards import CallbackGuard, SameKeys
from grantmill.operators.joins import left_join
from grantmill.plans.lines import (
    read_valid_lines,
    materialize_input_lines,
    load_input_lines,
)
from grantmill.plans.run import Run, RunOptions
from grantmill.sources.extracts import Extracts
from grantmill.sources.kept_lists import CONSULTANTS
from grantmill.sources.scratch import materialize
from grantmill.vocabulary import (
    LINE_KEY,
    LINE_DATE_STRING_COLUMNS,
    PROJECT_KEY,
    REQUEST_KEY,
)


def with_date_texts(extracts: Extracts, lines: DataFrame) -> DataFrame:
    """Join each line to its payment request's raw date string and apply manual corrections."""
    requests = request_dates(extracts["request_events"]).rows.select(
        *REQUEST_KEY, "evt_data"
    )
    return rules.with_manual_corrections(
        left_join(lines, requests, REQUEST_KEY), extracts["lookup_lists"]
    )


def with_line_dates(extracts: Extracts, lines: DataFrame) -> DataFrame:
    """Add the parsed invoice, payment and request dates to each line."""
    return rules.with_parsed_dates(with_date_texts(extracts, lines))


def load_dated_lines(extracts: Extracts) -> DataFrame:
    """Load the valid lines with their parsed dates."""
    return with_line_dates(extracts, read_valid_lines(extracts))


def with_application_columns(
    extracts: Extracts, lines: DataFrame, *columns: str
) -> DataFrame:
    """Add the given columns from each project's unique application to its lines."""
    return left_join(
        lines,
        get_unique_applications(extracts["applications"]).rows.select(
            *PROJECT_KEY, *columns
        ),
        PROJECT_KEY,
    )


def load_repaired_lines(extracts: Extracts) -> DataFrame:
    """Load the lines with parsed dates and repair implausible payment years."""
    return rules.with_repaired_payment_dates(
        with_application_columns(extracts, load_dated_lines(extracts), "ano_cand")
    )


def find_candidate_consultants(extracts: Extracts, accounts: DataFrame) -> DataFrame:
    """Return candidate consultants from the agency's list, falling back to a match on business activity."""
    return extracts.lists.instead_of(
        rules.find_consultancies_by_activity(accounts), CONSULTANTS
    )


def with_companies(
    extracts: Extracts, lines: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Add the applicant, application year, and declared or imputed consultant to each line."""
    lines_with_items = with_items(
        lines, get_current_items(extracts["investment_lines"]).rows
    )
    enriched = with_application_columns(
        extracts, lines_with_items, "ano_cand", "nif_promotor", "nif_consultora"
    )
    return rules.with_imputed_consultants(
        enriched, find_candidate_consultants(extracts, accounts)
    )


def line_dates(
    spark: SparkSession, source_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Store the invoice, payment and request dates of every line, and report values that fail to parse."""
    with Run(spark, source_dir, **options) as run:
        corrected = with_date_texts(run.extracts, load_input_lines(run))
        parsed = rules.with_parsed_dates(
            corrected.select(*LINE_KEY, *LINE_DATE_STRING_COLUMNS, "evt_data")
        )
        parse_guard = CallbackGuard(
            lambda written: run.check(
                "unreadable_line_dates", explode_parse_errors(written, LINE_KEY)
            )
        )
        return run.store("line_dates", parsed, parse_guard).drop(PARSE_ERRORS_COLUMN)


def payment_date_repair(
    spark: SparkSession, source_dir: str, agency: str | None = None
) -> DataFrame:
    """Return the original date, repaired date and applied rule for payments with an implausible year."""
    implausible = load_repaired_lines(Extracts(spark, source_dir, agency)).where(
        col("rule_no").isNotNull()
    )
    return implausible.select(*LINE_KEY, "old_pagamento", "data_pagamento", "rule_no")


def consultant_imputation(
    spark: SparkSession, source_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Store each line's consultant, imputed from a consultancy invoice's supplier if the application has none."""
    with Run(spark, source_dir, **options) as run:
        accounts = build_typed_accounts(run.extracts["company_accounts"]).rows
        activities_future = run.meanwhile(
            materialize, accounts.select("agency", "nif", "cae")
        )
        lines = materialize_input_lines(
            run, "n_doc", "n_ordem", "nif_fornecedor", "poc_conta"
        )
        imputed = with_companies(run.extracts, lines, activities_future.result())
        consultants = imputed.select(*LINE_KEY, "consultor_imputado", "nif_consultora")
        return run.store(
            "consultant_imputation", consultants, SameKeys(lines, LINE_KEY)
        )
