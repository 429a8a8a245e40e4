"""Derive features from the corrected lines and fill nulls that have a known default."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    try_subtract,
    when,
    year,
)

from grantmill.features.applications import get_partners_as_suppliers
from grantmill.features.indicators import get_indicator_columns
from grantmill.features.line_joins import join_within_project, with_lookup_columns
from grantmill.features.lines import has_supplier, is_ineligible
from grantmill.functions.dates import days_between
from grantmill.functions.flags import flag, flag_or_null
from grantmill.functions.names import label_of, quoted
from grantmill.operators.joins import left_join, with_match_flag, union_by_name
from grantmill.vocabulary import (
    CLAIMED_AMOUNT_COLUMNS,
    COMPANY_KEY,
    MISSING_CATEGORY,
    MISSING_COMPANY_NIF,
    PROJECT_KEY,
    PROJECT_SUPPLIER_KEY,
)

YOUNG_SUPPLIER_YEARS = 3

DERIVED_COLUMNS = (
    "inelegivel",
    "dias_entre_data_fat_e_pagam",
    "fornc_e_consult_proj",
    "consultora_em_quantos_projs",
    "projs_prom_e_consult",
    "projs_prom_e_fornec",
    "fornc_e_socio_proj",
    "anos_ate_fatura",
    "fornc_menos_3_anos",
)

# Columns where null means zero, and categorical columns where null is treated as its own category.
ZERO_FILL_COLUMNS = (
    *CLAIMED_AMOUNT_COLUMNS,
    "pg_valor_doc",
    "apresenta_socios",
    "vendas_merc_ext_sup_0_pre_proj",
    "consultora_em_quantos_projs",
)
CATEGORICAL_COLUMNS = (
    "cert_sn",
    "classe",
    "dimensao_emp",
    "loc_investimento",
    "loc_sede",
    "tipo_cae",
)

_PARTY_KEY = (*PROJECT_KEY, "nif_promotor", "nif_consultora", "nif_fornecedor")


def payment_delay_days() -> Column:
    """Return the number of days from invoice to payment."""
    return days_between(col("data_fatura"), col("data_pagamento"))


def with_derived_features(
    lines: DataFrame,
    details: DataFrame,
    accounts: DataFrame,
    reviewed_lines: DataFrame | None = None,
) -> DataFrame:
    """Add the label, the payment delay, the overlaps between a company's roles, and the supplier's age.

    For new requests, pass ``reviewed_lines`` to include their projects in the counts. No label is added in that case.
    """
    supplier_age = try_subtract(year("data_fatura"), col("first_accounts"))
    label = {"inelegivel": flag(is_ineligible())} if reviewed_lines is None else {}
    features = {
        "dias_entre_data_fat_e_pagam": payment_delay_days(),
        "anos_ate_fatura": supplier_age,
        "fornc_menos_3_anos": flag_or_null(supplier_age <= YOUNG_SUPPLIER_YEARS),
    }
    all_lines = (
        lines
        if reviewed_lines is None
        else union_by_name(df.select(*_PARTY_KEY) for df in (lines, reviewed_lines))
    )
    party_features = _build_party_features(lines, all_lines, details, accounts)
    joined = with_lookup_columns(
        lines,
        _PARTY_KEY,
        lambda keys: join_within_project(
            keys, party_features, _PARTY_KEY, null_safe=True
        ),
    )
    return joined.withColumns(label | features).drop("first_accounts")


def _build_party_features(
    lines: DataFrame, all_lines: DataFrame, details: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Build the features that depend only on a line's three companies, looking up each separately, once per project."""
    parties = lines.select(*_PARTY_KEY).distinct()
    consultant_counts, supplier_counts = (
        _count_projects_per_company(all_lines, role_column)
        for role_column in ("nif_consultora", "nif_fornecedor")
    )
    lookups_by_role = {
        "nif_consultora": {"consultora_em_quantos_projs": consultant_counts},
        "nif_promotor": {
            "projs_prom_e_consult": consultant_counts,
            "projs_prom_e_fornec": supplier_counts,
        },
        "nif_fornecedor": {
            "first_accounts": accounts.groupBy(*COMPANY_KEY).agg(F.min("ano"))
        },
    }
    features = with_match_flag(
        parties,
        get_partners_as_suppliers(details),
        PROJECT_SUPPLIER_KEY,
        "fornc_e_socio_proj",
    )
    for role_column, lookups_by_feature in lookups_by_role.items():
        role_features = lines.select(*PROJECT_KEY, role_column).distinct()
        for name, lookup in lookups_by_feature.items():
            role_features = left_join(
                role_features,
                lookup.toDF("agency", role_column, name),
                ["agency", role_column],
            )
        features = join_within_project(
            features, role_features, (*PROJECT_KEY, role_column)
        )
    return features.fillna(
        0, subset=["projs_prom_e_consult", "projs_prom_e_fornec"]
    ).withColumns(
        {
            "fornc_e_socio_proj": flag(col("fornc_e_socio_proj")),
            "fornc_e_consult_proj": flag(
                has_supplier() & (col("nif_fornecedor") == col("nif_consultora"))
            ),
        }
    )


def _count_projects_per_company(lines: DataFrame, role_column: str) -> DataFrame:
    return (
        lines.where(col(role_column) != MISSING_COMPANY_NIF)
        .groupBy("agency", role_column)
        .agg(count_distinct("n_proj"))
    )


def fill_default_values(
    lines: DataFrame, agencies_by_indicator: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Fill null amounts, flags and each agency's own indicators with 0, and null categories with ``MISSING_CATEGORY``."""
    indicator_fills = {
        name: coalesce(
            col(quoted(name)),
            when(col("agency").isin(agencies_by_indicator.get(label_of(name), [])), 0),
        )
        for name in get_indicator_columns(lines.columns)
    }
    zero_fills = {name: coalesce(name, lit(0)) for name in ZERO_FILL_COLUMNS}
    category_fills = {
        name: coalesce(col(name).cast("string"), lit(MISSING_CATEGORY))
        for name in CATEGORICAL_COLUMNS
    }
    return lines.withColumns(indicator_fills | zero_fills | category_fills)
