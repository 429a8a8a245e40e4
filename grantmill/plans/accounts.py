"""Jobs that write the company accounts table and derive invoice line features from it."""

from collections.abc import Sequence
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from grantmill.features import accounts as rules
from grantmill.features.accounts import LINE_ROLES, COMPANY_BUCKET_COLUMNS
from grantmill.operators.guards import CallbackGuard, SameKeys
from grantmill.operators.joins import left_join
from grantmill.plans.corrections import with_companies, with_line_dates
from grantmill.plans.lines import load_input_lines
from grantmill.plans.run import Run, RunOptions
from grantmill.plans.supplied import get_required_ratios
from grantmill.session import run_concurrently
from grantmill.sources.buckets import Buckets
from grantmill.sources.extracts import Extracts
from grantmill.sources.scratch import materialize
from grantmill.vocabulary import LINE_KEY, RATIOS

AUDIT_PARTITIONS = ("agency", "role_name")


def load_validated_accounts(run: Run) -> DataFrame:
    """Return the typed accounts, materialized and bucketed by company, after checking for conflicting years.

    If a concurrent run writes the accounts, its output is reused.
    """
    if run.shared_accounts and (shared_result := run.shared_accounts.result()):
        accounts_df, conflicts_df = shared_result
        run.check("clashing_company_accounts", conflicts_df)
        return accounts_df
    buckets = _company_buckets(run.extracts)
    typed_accounts = rules.build_typed_accounts(
        run.extracts["company_accounts"], buckets
    )
    return run.settle("company_accounts", typed_accounts, buckets.materialize)


def store_accounts(run: Run) -> DataFrame:
    """Write the typed accounts for reuse by later runs. Conflicting years are those missing from the written table."""
    buckets = _company_buckets(run.extracts)
    typed_accounts = rules.build_typed_accounts(
        run.extracts["company_accounts"], buckets
    )

    def find_conflicts(written_df: DataFrame) -> DataFrame:
        written_keys_df = written_df.select(
            *typed_accounts.key, lit(True).alias("is_stored")
        )
        joined_df = left_join(
            typed_accounts.table.select(*typed_accounts.key),
            written_keys_df,
            typed_accounts.key,
            null_safe=True,
            bucketed_by=COMPANY_BUCKET_COLUMNS,
        )
        return joined_df.where("is_stored IS NULL").select(*typed_accounts.key)

    conflict_guard = CallbackGuard(
        lambda written_df: run.check(
            "clashing_company_accounts", find_conflicts(written_df)
        )
    )
    accounts_df = run.store(
        "company_accounts", typed_accounts.rows, conflict_guard, buckets=buckets
    )
    if run.shared_accounts:
        run.shared_accounts.set_result((accounts_df, find_conflicts(accounts_df)))
    return accounts_df


def _company_buckets(extracts: Extracts) -> Buckets:
    return Buckets.sized_for(extracts["company_accounts"], COMPANY_BUCKET_COLUMNS)


def materialize_lines_and_accounts(
    extracts: Extracts, input_lines_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Materialize the lines and the typed accounts and return both, adding each role's company and year to the lines."""
    return _with_roles(
        extracts, *_materialize_dated_lines_and_accounts(extracts, input_lines_df)
    )


def _materialize_dated_lines_and_accounts(
    extracts: Extracts, input_lines_df: DataFrame
) -> list[DataFrame]:
    required_cols = ("n_doc", "n_ordem", "nif_fornecedor", "poc_conta", "data_ppi")
    buckets = _company_buckets(extracts)
    return run_concurrently(
        extracts.spark,
        lambda: materialize(
            with_line_dates(extracts, input_lines_df).select(*LINE_KEY, *required_cols)
        ),
        lambda: buckets.materialize(
            rules.build_typed_accounts(extracts["company_accounts"], buckets).rows
        ),
    )


def _with_roles(
    extracts: Extracts, lines_df: DataFrame, accounts_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    company_cols = (role.company for role in LINE_ROLES)
    return (
        with_companies(extracts, lines_df, accounts_df).select(
            *LINE_KEY, "ano_cand", "data_ppi", *company_cols
        ),
        accounts_df,
    )


def store_audit(
    run: Run,
    df: DataFrame,
    order_col: str,
    accounts_df: DataFrame,
    roles: Sequence[rules.Role],
) -> DataFrame:
    """Write the accounts matched to each project and company, partitioned by agency and role."""
    audit_df = rules.build_accounts_audit(df, order_col, accounts_df, roles)
    return run.store(
        "accounts_audit_table", audit_df, partition_by=AUDIT_PARTITIONS
    ).select(*audit_df.columns)


def clean_company_accounts(
    spark: SparkSession, source_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Write one typed accounts row per company and year. Years with conflicting rows are reported and excluded."""
    with Run(spark, source_dir, **options) as run:
        return store_accounts(run)


def line_accounts_table(
    spark: SparkSession,
    source_dir: str,
    ratios: Sequence[str] = RATIOS,
    **options: Unpack[RunOptions],
) -> DataFrame:
    """Write the selected ``ratios`` of each line's applicant, consultant and supplier for the two preceding years.

    The written table has one column per ratio; the returned DataFrame packs each year's ratios into an array.
    """
    with Run(spark, source_dir, **options) as run:
        ratios = get_required_ratios(run, ratios)
        lines_df, accounts_df = _materialize_dated_lines_and_accounts(
            run.extracts, load_input_lines(run)
        )
        line_roles_df, _ = _with_roles(run.extracts, lines_df, accounts_df)
        features_df = rules.build_accounts_features(
            materialize(line_roles_df), LINE_KEY, accounts_df, LINE_ROLES, ratios
        )
        written_df = run.store(
            "line_accounts_table", features_df, SameKeys(lines_df, LINE_KEY)
        )
    return written_df.selectExpr(
        *LINE_KEY,
        *rules.packed_accounts_exprs(LINE_ROLES, ratios=ratios),
        *rules.missing_flags(LINE_ROLES),
    )


def accounts_audit_table(
    spark: SparkSession, source_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Write the accounts matched to each project, company and role, so that auditors can trace them."""
    with Run(spark, source_dir, **options) as run:
        lines_df, accounts_df = materialize_lines_and_accounts(
            run.extracts, load_input_lines(run)
        )
        return store_audit(run, lines_df, "n_linha", accounts_df, LINE_ROLES)


def accounts_as_of(
    spark: SparkSession, source_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Write the latest accounts of each line's supplier as of one and two years before the line's request."""
    with Run(spark, source_dir, **options) as run:
        accounts_future = run.meanwhile(
            materialize,
            rules.build_typed_accounts(run.extracts["company_accounts"]).rows,
        )
        dated_lines_df = with_line_dates(run.extracts, load_input_lines(run))
        lines_df = materialize(
            dated_lines_df.select(*LINE_KEY, "nif_fornecedor", "data_ppi")
        )
        features_df = rules.build_latest_accounts_features(
            lines_df, LINE_KEY, accounts_future.result(), rules.LINE_SUPPLIER
        )
        return run.store("accounts_as_of", features_df, SameKeys(lines_df, LINE_KEY))
