"""Line-level and project-level features derived from annual company accounts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, min_by, when

from grantmill.features.line_joins import join_within_project, join_on_line_key
from grantmill.functions.numbers import read_code, read_decimal
from grantmill.functions.tax_numbers import read_tax_number
from grantmill.operators.joins import left_join
from grantmill.operators.keys import Resolved, deduplicate_rows
from grantmill.operators.periods import (
    row_at_lag,
    exact_lags,
    collect_lagged_rows,
    as_of_lags,
    exact_lags_for_keys,
)
from grantmill.sources.buckets import Buckets
from grantmill.sources.scratch import materialize
from grantmill.vocabulary import COMPANY_KEY, LINE_KEY, PROJECT_KEY, RATIOS

COMPANY_YEAR_KEY = (*COMPANY_KEY, "ano")

# Typed accounts are bucketed by company, so only the lookup keys and the matched rows need to be shuffled.
COMPANY_BUCKET_COLUMNS = ("nif",)

# Use one- and two-year lags to avoid data leakage: later accounts were not available at the time.
LAGS = (1, 2)


@dataclass(frozen=True)
class Role:
    """A company's role in a line or project: its column prefix, tax number column and reference year expression."""

    name: str
    company: str
    year_sql: str

    def column(self, field: str, lag: int) -> str:
        """Return the feature column name for a field and lag, e.g. ``prom_mscore_t1``."""
        return f"{self.name}_{field}_t{lag}"

    def columns(self, fields: Sequence[str]) -> list[str]:
        return [self.column(field, lag) for lag in LAGS for field in fields]

    @property
    def missing_flags(self) -> list[str]:
        """Names of the missing-accounts flag columns, one per lag."""
        return self.columns(["falta_ies"])


APPLICANT = Role("prom", "nif_promotor", "ano_cand")
LINE_SUPPLIER = Role("fornec", "nif_fornecedor", "year(data_ppi)")
LINE_ROLES = (
    APPLICANT,
    Role("consul", "nif_consultora", "year(data_ppi)"),
    LINE_SUPPLIER,
)
PROJECT_ROLES = (APPLICANT, Role("consul", "nif_consultora", "ano_cand"))

# Fields that identify the matched accounts record, as opposed to its financial values.
IDENTITY_FIELDS = ("ano", "cae")


def build_typed_accounts(
    company_accounts: DataFrame, buckets: Buckets | None = None
) -> Resolved:
    """Parse accounts and deduplicate to one row per company and year across extracts. Error markers become null.

    Deduplication runs within ``buckets``, unless duplicates from a few companies would skew a bucket.
    """
    parsed = company_accounts.select(
        "agency",
        read_tax_number(col("nif")).alias("nif"),
        "ano",
        read_code(col("cae")).alias("cae"),
        *(read_decimal(col(ratio)).alias(ratio) for ratio in RATIOS),
    ).where("nif IS NOT NULL AND ano IS NOT NULL")
    if buckets and buckets.are_even_for(parsed.withColumn("n_rows", lit(1))):
        parsed = buckets.spread(parsed)
    return deduplicate_rows(parsed, COMPANY_YEAR_KEY)


def build_accounts_features(
    df: DataFrame,
    keep_columns: Sequence[str],
    accounts: DataFrame,
    roles: Sequence[Role],
    ratios: Sequence[str] = RATIOS,
) -> DataFrame:
    """Return ``keep_columns``, each role's accounts at exact one- and two-year lags, and missing-accounts flags."""
    fields = (*IDENTITY_FIELDS, *ratios)
    history = accounts.select(*COMPANY_KEY, *fields)
    joined = df
    for role in roles:
        lagged_accounts = exact_lags_for_keys(
            history,
            _select_company_years(df, role),
            COMPANY_KEY,
            "ano",
            LAGS,
            COMPANY_BUCKET_COLUMNS,
        )
        joined = _join_role_accounts(joined, lagged_accounts, role)
    return joined.selectExpr(
        *keep_columns, *_flatten_exprs(roles, fields), *_missing_flag_exprs(roles)
    )


def build_bucketed_accounts_features(
    lines: DataFrame,
    buckets: Buckets,
    accounts: DataFrame,
    ratios: Sequence[str] = RATIOS,
) -> DataFrame:
    """Build accounts features for bucketed lines, shuffling each company-year only once per project and role."""
    fields = (*IDENTITY_FIELDS, *ratios)
    history = accounts.select(*COMPANY_KEY, *fields)
    company_roles = explode_by_role(lines, PROJECT_KEY, LINE_ROLES)
    lagged_accounts = buckets.materialize(
        collect_lagged_rows(
            history, company_roles, COMPANY_KEY, "ano", LAGS, COMPANY_BUCKET_COLUMNS
        )
    )
    features = lines.select(*LINE_KEY)
    for role in LINE_ROLES:
        lookup_keys = lines.selectExpr(
            *LINE_KEY, f"{role.company} AS nif", f"{role.year_sql} AS ano"
        )
        role_accounts = join_within_project(
            lookup_keys,
            lagged_accounts.where(col("role_name") == role.name),
            (*PROJECT_KEY, "nif"),
        )
        role_lags = role_accounts.select(
            *LINE_KEY,
            *(row_at_lag("ano", lag).alias(f"{role.name}_t{lag}") for lag in LAGS),
        )
        features = join_on_line_key(
            features,
            role_lags.selectExpr(
                *LINE_KEY, *_flatten_exprs([role], fields), *_missing_flag_exprs([role])
            ),
        )
    return features.selectExpr(
        *LINE_KEY, *get_role_columns(LINE_ROLES, fields), *missing_flags(LINE_ROLES)
    )


def build_latest_accounts_features(
    df: DataFrame, keep_columns: Sequence[str], accounts: DataFrame, role: Role
) -> DataFrame:
    """Like ``build_accounts_features`` for a single role, but fall back to an earlier year when one is missing."""
    joined = _join_role_accounts(
        df,
        as_of_lags(accounts, _select_company_years(df, role), COMPANY_KEY, "ano", LAGS),
        role,
    )
    return joined.selectExpr(
        *keep_columns,
        f"{role.year_sql} AS ref_ano",
        *_flatten_exprs([role], (*IDENTITY_FIELDS, *RATIOS)),
    )


def explode_by_role(
    df: DataFrame, keep_columns: Sequence[str], roles: Sequence[Role]
) -> DataFrame:
    """Explode each row into one row per role, with ``role_name``, the company ``nif`` and reference year ``ano``."""
    stack_args = ", ".join(
        f"'{role.name}', {role.company}, {role.year_sql}" for role in roles
    )
    return df.selectExpr(
        *keep_columns, f"stack({len(roles)}, {stack_args}) AS (role_name, nif, ano)"
    )


def with_available_lag_years(role_rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the lagged years ``ano_t1`` and ``ano_t2`` to ``explode_by_role`` output, null where accounts are missing."""
    lagged_accounts = exact_lags(
        accounts.select(*COMPANY_YEAR_KEY), COMPANY_KEY, "ano", LAGS
    )
    available_years = lagged_accounts.selectExpr(
        *COMPANY_YEAR_KEY, *(f"t{lag}.ano AS ano_t{lag}" for lag in LAGS)
    )
    return left_join(role_rows, available_years, COMPANY_YEAR_KEY)


def build_accounts_audit(
    df: DataFrame, order_column: str, accounts: DataFrame, roles: Sequence[Role]
) -> DataFrame:
    """Return the first matched accounts for each lag, ordered by ``order_column``, per project, role and company."""
    group_key = (*PROJECT_KEY, "role_name", "nif")
    first_seen = materialize(
        explode_by_role(
            df.withColumn("position", col(order_column)),
            [*PROJECT_KEY, "position"],
            roles,
        )
        .where(col("nif").isNotNull())
        .groupBy(*group_key, "ano")
        .agg(F.min("position").alias("position"))
    )
    fields = (*IDENTITY_FIELDS, *RATIOS)
    lag_columns = [f"t{lag}" for lag in LAGS]
    lagged_accounts = exact_lags_for_keys(
        accounts.select(*COMPANY_KEY, *fields),
        first_seen,
        COMPANY_KEY,
        "ano",
        LAGS,
        COMPANY_BUCKET_COLUMNS,
    )
    audit = (
        left_join(first_seen, lagged_accounts, COMPANY_YEAR_KEY)
        .groupBy(*group_key)
        .agg(
            *(
                min_by(
                    lag_column, when(col(lag_column).isNotNull(), col("position"))
                ).alias(lag_column)
                for lag_column in lag_columns
            )
        )
    )
    return audit.selectExpr(
        *group_key,
        *(
            f"{lag_column}.{field} AS {field}_{lag_column}"
            for lag_column in lag_columns
            for field in fields
        ),
    )


def packed_accounts_exprs(
    roles: Sequence[Role],
    fields: Sequence[str] = IDENTITY_FIELDS,
    ratios: Sequence[str] = RATIOS,
) -> list[str]:
    """Return SQL expressions for ``fields`` and one ratio array per role and lag, for display rather than training."""
    exprs = []
    for role in roles:
        for lag in LAGS:
            elements = ", ".join(role.column(ratio, lag) for ratio in ratios)
            exprs += [role.column(field, lag) for field in fields]
            exprs.append(f"array({elements}) AS {role.column('ratios', lag)}")
    return exprs


def get_role_columns(roles: Sequence[Role], fields: Sequence[str]) -> list[str]:
    """Return the feature column names for the given fields across all roles and lags."""
    return [name for role in roles for name in role.columns(fields)]


def get_ratio_names(columns: Sequence[str]) -> list[str]:
    """Return the ratios present in a feature table's columns."""
    return [ratio for ratio in RATIOS if APPLICANT.column(ratio, LAGS[0]) in columns]


def missing_flags(roles: Sequence[Role]) -> list[str]:
    """Return the names of the missing-accounts flag columns for the given roles."""
    return [name for role in roles for name in role.missing_flags]


def _select_company_years(df: DataFrame, role: Role) -> DataFrame:
    return df.selectExpr("agency", f"{role.company} AS nif", f"{role.year_sql} AS ano")


def _join_role_accounts(
    df: DataFrame, lagged_accounts: DataFrame, role: Role
) -> DataFrame:
    keyed = df.withColumns({"nif": col(role.company), "ano": expr(role.year_sql)})
    joined = left_join(keyed, lagged_accounts, COMPANY_YEAR_KEY).drop("nif", "ano")
    return joined.withColumnsRenamed({f"t{lag}": f"{role.name}_t{lag}" for lag in LAGS})


def _missing_flag_exprs(roles: Sequence[Role]) -> list[str]:
    return [
        f"int({role.name}_t{lag} IS NULL) AS {role.column('falta_ies', lag)}"
        for role in roles
        for lag in LAGS
    ]


def _flatten_exprs(roles: Sequence[Role], fields: Sequence[str]) -> list[str]:
    return [
        f"{role.name}_t{lag}.{field} AS {role.column(field, lag)}"
        for role in roles
        for lag in LAGS
        for field in fields
    ]
