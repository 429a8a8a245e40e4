"""Pipeline that builds the training tables for the invoice line ineligibility model from the source extracts."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple, Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, size, when

from grantmill.features import corrections, derived, training_sets
from grantmill.features.accounts import (
    LINE_ROLES,
    build_bucketed_accounts_features,
    missing_flags,
    packed_accounts_exprs,
    get_ratio_names,
    get_role_columns,
)
from grantmill.features.imputation import FILL_KINDS
from grantmill.features.indicators import get_indicator_columns
from grantmill.features.line_joins import join_on_line_key
from grantmill.features.lines import LINE_TABLE_COLUMNS, merge_tables
from grantmill.features.readability import PARSE_ERRORS_COLUMN, explode_parse_errors
from grantmill.features.training_sets import TRAINING_SET_KEY
from grantmill.functions.names import array_of, quoted, to_safe_column_names
from grantmill.functions.tax_numbers import TAX_NUMBER_KINDS
from grantmill.operators.encoding import (
    category_values,
    collect_categories,
    labels,
    active_labels,
)
from grantmill.operators.guards import CallbackGuard, SameKeys
from grantmill.operators.joins import left_join
from grantmill.operators.nulls import count_nulls
from grantmill.plans.accounts import store_accounts
from grantmill.plans.applications import (
    indicator_owners,
    store_application_table,
    store_review_table,
)
from grantmill.plans.corrections import find_candidate_consultants
from grantmill.plans.lines import store_line_table, store_request_table
from grantmill.plans.preparation import store_complete_rows, store_imputed
from grantmill.plans.run import LINE_TABLE, Run, RunOptions, resumable
from grantmill.plans.supplied import (
    store_supplied,
    store_with_supplied,
    get_required_ratios,
    read_working_features,
)
from grantmill.session import map_concurrently, run_concurrently
from grantmill.sources.kept_lists import CLOSING_PROJECTS
from grantmill.sources.stored_table import StoredTable
from grantmill.vocabulary import (
    AGENCY_KEY,
    LINE_KEY,
    PROJECT_KEY,
    RATIOS,
    TEXT_METRIC_COLUMNS,
)

LABEL = "inelegivel"

FEATURE_TABLE = "ineligibility_feature_table"
IMPUTED_TABLES = "ineligibility_imputed_tables"
MODEL_ROWS = "ineligibility_model_rows"
ONE_HOT_TABLE = "ineligibility_one_hot_table"
MODEL_TABLE = "ineligibility_model_table"
STAGES = (
    "application_table",
    "application_review_table",
    "payment_request_table",
    "invoice_line_table",
    "merged_line_table",
    "corrected_line_table",
    "derived_line_table",
    "known_values_table",
    "line_accounts_table",
    FEATURE_TABLE,
    IMPUTED_TABLES,
    MODEL_ROWS,
    MODEL_TABLE,
)
ORIGINS = ("text_lines",)

# Maps each input of the merged line table to its source extracts and the function that stores it.
MERGED_STAGES = {
    "invoice_line_table": (
        ["invoice_lines", "expense_reviews", "investment_lines", CLOSING_PROJECTS],
        store_line_table,
    ),
    "payment_request_table": (["request_events"], store_request_table),
    "application_review_table": (["application_reviews"], store_review_table),
    "application_table": (
        ["applications", "funding_lines", "application_details", "lookup_lists"],
        store_application_table,
    ),
}

# Feature columns that are returned individually; the other numeric columns are packed into arrays.
_NAMED_FEATURES = (
    *(
        "n_doc",
        "ppi",
        "n_ordem",
        "poc_conta",
        "cert_sn",
        "an_eleg_e",
        "nif_fornecedor",
        "classe",
        "classe_grupo",
    ),
    *(
        "projs_aprov_prom",
        "nif_promotor",
        "nif_consultora",
        "dimensao_emp",
        "loc_investimento",
        "loc_sede",
    ),
    *(
        "nome_grupo_cae_proj",
        "tipo_cae",
        "data_fatura",
        "data_pagamento",
        "data_ppi",
        LABEL,
    ),
)


def store_merged(run: Run) -> DataFrame:
    """Store the invoice line, request, review and application tables concurrently, then store their join."""
    lines, *other_tables = run_concurrently(
        run.spark,
        *(partial(run.reuse, stage, *spec) for stage, spec in MERGED_STAGES.items()),
    )
    return run.store_lines(
        "merged_line_table", merge_tables(lines, *other_tables), lines
    )


class CorrectedTables(NamedTuple):
    """The stored corrected lines and other inputs to downstream stages. ``reviewed`` is set when processing new lines."""

    lines: DataFrame
    accounts: DataFrame
    indicator_owners: dict[str, list[str]]
    reviewed: DataFrame | None = None


def store_corrections(run: Run, merged: DataFrame, accounts: DataFrame) -> DataFrame:
    """Apply all corrections to the merged lines and store them. Parse errors are reported from the written table."""
    corrected = corrections.correct_lines(
        merged,
        run.extracts["lookup_lists"],
        find_candidate_consultants(run.extracts, accounts),
    )
    parse_guard = CallbackGuard(
        lambda written: run.check(
            "unreadable_line_values", explode_parse_errors(written, LINE_KEY)
        )
    )
    return run.store_lines("corrected_line_table", corrected, merged, parse_guard)


def store_stages_through_corrections(run: Run) -> CorrectedTables:
    """Store every stage up to and including the corrected lines."""
    accounts_future = run.meanwhile(
        run.reuse, "company_accounts", ["company_accounts"], store_accounts
    )
    lines = store_corrections(run, store_merged(run), accounts_future.result())
    return CorrectedTables(lines, accounts_future.result(), indicator_owners(run))


def store_derived(run: Run, corrected: CorrectedTables) -> DataFrame:
    """Store the corrected lines with the label and the derived features."""
    details = run.extracts["application_details"]
    lines = derived.with_derived_features(
        corrected.lines, details, corrected.accounts, corrected.reviewed
    )
    return run.store_lines(
        "derived_line_table", lines.drop(PARSE_ERRORS_COLUMN), corrected.lines
    )


def store_known_values(run: Run, corrected: CorrectedTables) -> DataFrame:
    """Store the derived lines before and after filling default values, with a null report for each."""
    lines = store_derived(run, corrected)
    run.report("nulls_before_known_values", count_nulls(lines, AGENCY_KEY))
    with_defaults = derived.fill_default_values(lines, corrected.indicator_owners)
    filled = run.store_lines("known_values_table", with_defaults, lines)
    run.report("nulls_after_known_values", count_nulls(filled, AGENCY_KEY))
    return filled


def store_line_accounts(
    run: Run, corrected: CorrectedTables, ratios: Sequence[str]
) -> DataFrame:
    """Store the prior years' accounts features for each line's three companies."""
    buckets = run.table(LINE_TABLE).last_write().buckets
    features = build_bucketed_accounts_features(
        corrected.lines, buckets, corrected.accounts, get_required_ratios(run, ratios)
    )
    return run.store_lines("line_accounts_table", features, corrected.lines)


def store_features(
    run: Run,
    corrected: CorrectedTables,
    text_metrics: StoredTable,
    ratios: Sequence[str],
) -> None:
    """Store the stages from the corrected lines to the feature table, a bucketed join of two wide tables."""
    steps = partial(store_known_values, run, corrected), partial(
        store_line_accounts, run, corrected, ratios
    )
    lines, accounts = run_concurrently(run.spark, *steps)
    features = join_on_line_key(lines, accounts)
    supplied = dict.fromkeys(ORIGINS, text_metrics)
    guard = SameKeys(lines, LINE_KEY)
    buckets = run.table(LINE_TABLE).last_write().buckets
    store_with_supplied(
        run,
        FEATURE_TABLE,
        features,
        supplied,
        ratios,
        guard,
        partial(_join_project_features, lines),
        buckets,
    )


def _join_project_features(
    lines: DataFrame, features: DataFrame, by_project: DataFrame
) -> DataFrame:
    return join_on_line_key(
        features, left_join(lines.select(*LINE_KEY), by_project, PROJECT_KEY)
    )


def store_feature_table(run: Run, ratios: Sequence[str] = RATIOS) -> None:
    """Store every stage from the extracts to the feature table, using the given financial ``ratios``."""
    (origin,) = ORIGINS
    get_required_ratios(
        run, ratios
    )  # Fail fast on an invalid ratio list, before any stage runs.
    text_metrics_future = run.meanwhile(
        run.reuse, origin, ["project_features"], partial(store_supplied, origin=origin)
    )
    corrected = store_stages_through_corrections(run)
    text_metrics_future.result()
    store_features(run, corrected, run.table(origin), ratios)


@resumable
def transform(run: Run, ratios: Sequence[str] = RATIOS) -> None:
    """Build and store the feature table. This is the first step of a run."""
    store_feature_table(run, ratios)


@resumable
def impute(run: Run) -> None:
    """Impute missing values in the stored feature table and store the results."""
    features = read_working_features(run, FEATURE_TABLE)
    store_imputed(run, IMPUTED_TABLES, features, features, LINE_ROLES, LINE_KEY)


@resumable
def choose_rows(run: Run) -> None:
    """Select the complete rows usable for training from the imputed tables and store them."""
    store_complete_rows(
        run,
        MODEL_ROWS,
        training_sets.get_line_candidates(run.load(IMPUTED_TABLES)),
        LINE_KEY,
        LABEL,
    )


@resumable
def finish(run: Run) -> None:
    """Store the complete rows of the imputed tables, their one-hot encoding and the normalised model table."""
    choose_rows(run)
    partitions = run.table(MODEL_ROWS).read_parts()
    all_rows = run.load(MODEL_ROWS)
    distinct_values = run.store(
        "category_values",
        category_values(all_rows, TRAINING_SET_KEY, derived.CATEGORICAL_COLUMNS),
    )
    categories = collect_categories(distinct_values)
    column_names = to_safe_column_names(
        label
        for partition_categories in categories.values()
        for label in labels(partition_categories)
    )
    common_schema = all_rows.drop(*training_sets.REPLACED_CATEGORIES).schema

    def store_encoded(stage: str, preprocess: Callable[[DataFrame], DataFrame]) -> None:
        encoded_partitions = map_concurrently(
            run.spark,
            lambda key: training_sets.encoded(
                preprocess(partitions[key]), categories.get(key, {}), column_names
            ),
            partitions,
        )
        run.store_parts(stage, encoded_partitions, TRAINING_SET_KEY, common_schema)

    run.meanwhile(store_encoded, ONE_HOT_TABLE, lambda df: df)
    store_encoded(MODEL_TABLE, training_sets.normalised)


def one_hot_summary(df: DataFrame) -> list[Column]:
    """Return expressions for a row's active one-hot column names and its training set's one-hot column count."""
    prefixes = tuple(f"{name}_" for name in derived.CATEGORICAL_COLUMNS)
    one_hot_columns = [name for name in df.columns if name.startswith(prefixes)]
    n_one_hot = size(array_compact(array_of("{0}", one_hot_columns)))
    return [
        active_labels(one_hot_columns).alias("hot_columns"),
        n_one_hot.alias("n_hot_columns"),
    ]


def model_table_summary(df: DataFrame) -> DataFrame:
    """Summarise each model table row: its label, amounts, active one-hot columns and one-hot column count."""
    return df.select(
        *LINE_KEY,
        "fill_kind",
        LABEL,
        "dimensao_emp",
        *one_hot_summary(df),
        *training_sets.AMOUNT_COLUMNS,
    )


def merged_line_table(
    spark: SparkSession, source_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Store each invoice line joined with its request, review and application; return the joined columns."""
    with Run(spark, source_dir, **options) as run:
        merged = store_merged(run)
    added_columns = merged.drop(
        *LINE_TABLE_COLUMNS, *get_indicator_columns(merged.columns)
    ).columns
    return merged.select(*LINE_KEY, "n_doc", "ppi", *added_columns)


def corrected_line_table(
    spark: SparkSession, source_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Store the merged lines with partners, dates, consultants and amounts corrected; return the corrected columns."""
    with Run(spark, source_dir, **options) as run:
        return store_stages_through_corrections(run).lines.select(
            *LINE_KEY,
            *("socios", "data_fatura", "data_pagamento", "data_ppi"),
            *("consultor_imputado", "nif_consultora", "nif_consul_valido"),
            *(f"tipo_consul_{kind}" for kind in TAX_NUMBER_KINDS),
            "pg_valor_doc",
        )


def derived_line_table(
    spark: SparkSession, source_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Store the corrected lines with label, payment delay, role overlaps and supplier age; return the new columns."""
    with Run(spark, source_dir, **options) as run:
        return store_derived(run, store_stages_through_corrections(run)).select(
            *LINE_KEY, *derived.DERIVED_COLUMNS
        )


def known_values_table(
    spark: SparkSession, source_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Store the lines with null amounts set to 0 and null categories given a default; return the filled columns."""
    with Run(spark, source_dir, **options) as run:
        filled = store_known_values(run, store_stages_through_corrections(run))
    return filled.select(
        *LINE_KEY, *derived.ZERO_FILL_COLUMNS, *derived.CATEGORICAL_COLUMNS
    )


def known_values_null_report(
    spark: SparkSession, source_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Return the null count of each line column before and after default values are filled."""
    with Run(spark, source_dir, **options) as run:
        indicators = get_indicator_columns(
            store_known_values(run, store_stages_through_corrections(run)).columns
        )
    before, after = (
        run.load_report(f"nulls_{phase}_known_values").withColumnRenamed(
            "n_null", f"nulls_{phase}"
        )
        for phase in ("before", "after")
    )
    return left_join(
        before.where(~col("column_name").isin(indicators)),
        after.drop("n_rows"),
        ["agency", "column_name"],
    )


def ineligibility_feature_table(
    spark: SparkSession, source_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Store one wide, labelled feature row per invoice line, with company accounts and text metrics.

    The stored table has one column per feature. For readability, the result packs each year's ratios into an
    array, and the remaining numeric columns into one array per data type, sorted by column name.
    """
    with Run(spark, source_dir, **options) as run:
        transform(run)
    features = read_working_features(run, FEATURE_TABLE)
    metric_columns = [name for name in TEXT_METRIC_COLUMNS if name in features.columns]
    accounts_exprs = packed_accounts_exprs(
        LINE_ROLES, ratios=get_ratio_names(features.columns)
    )
    selected = (
        *LINE_KEY,
        *_NAMED_FEATURES,
        *accounts_exprs,
        *missing_flags(LINE_ROLES),
        *metric_columns,
    )
    remaining_dtypes = features.drop(
        *selected,
        *get_role_columns(LINE_ROLES, RATIOS),
        *get_indicator_columns(features.columns),
    ).dtypes
    columns_by_type = {
        dtype: sorted(
            name for name, column_type in remaining_dtypes if column_type == dtype
        )
        for dtype in ("int", "bigint", "double")
    }
    array_exprs = (
        f"array({', '.join(map(quoted, names))}) AS {dtype}_values"
        for dtype, names in columns_by_type.items()
    )
    return features.selectExpr(*selected, *array_exprs)


def ineligibility_imputed_tables(
    spark: SparkSession, source_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Store the feature table with nulls of known cause imputed by both fill kinds; return the accounts columns."""
    with Run(spark, source_dir, **options) as run:
        transform(run)
        impute(run)
    return run.load(IMPUTED_TABLES).selectExpr(
        *LINE_KEY, "fill_kind", *packed_accounts_exprs(LINE_ROLES)
    )


def null_report(
    spark: SparkSession, source_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Store each feature column's null count before imputation and after each fill kind."""
    with Run(spark, source_dir, **options) as run:
        transform(run)
        impute(run)
    indicators = get_indicator_columns(run.load(FEATURE_TABLE).columns)
    join_keys = ["agency", "column_name"]
    before = run.load_report("nulls_before_imputation").withColumnRenamed(
        "n_null", "nulls_before"
    )
    after = (
        run.load_report("nulls_after_imputation")
        .groupBy(*join_keys)
        .agg(
            *(
                F.max(when(col("fill_kind") == k, col("n_null"))).alias(
                    f"nulls_after_{k}"
                )
                for k in FILL_KINDS
            )
        )
    )
    report = left_join(
        before.where(~col("column_name").isin(indicators)), after, join_keys
    )
    return run.store("reports/null_report", report)


def ineligibility_model_rows(
    spark: SparkSession, source_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Store the complete feature rows of sampled lines in approved projects; return their labels."""
    with Run(spark, source_dir, **options) as run:
        transform(run)
        impute(run)
        choose_rows(run)
    sparse_counts = run.load("column_screen").select(
        *TRAINING_SET_KEY, size("sparse_columns").alias("n_sparse")
    )
    return left_join(run.load(MODEL_ROWS), sparse_counts, TRAINING_SET_KEY).select(
        *LINE_KEY, "fill_kind", LABEL, "n_sparse"
    )


def ineligibility_model_table(
    spark: SparkSession, source_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Store the training tables, with categories one-hot encoded and amounts normalised; return a summary per row."""
    with Run(spark, source_dir, **options) as run:
        transform(run)
        impute(run)
        finish(run)
    return model_table_summary(run.load(MODEL_TABLE))
