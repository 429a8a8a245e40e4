"""Build training sets from the imputed tables, one per agency and imputation strategy (``fill_kind``)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    when,
)

from grantmill.features.accounts import (
    IDENTITY_FIELDS,
    LINE_ROLES,
    PROJECT_ROLES,
    get_role_columns,
)
from grantmill.features.derived import CATEGORICAL_COLUMNS
from grantmill.features.indicators import get_indicator_columns
from grantmill.features.lines import TOTAL_COLUMNS
from grantmill.functions.names import array_of
from grantmill.operators.encoding import Categories, one_hot_encode, l2_normalize_rows
from grantmill.operators.joins import left_join, semi_join, union_by_name
from grantmill.operators.nulls import is_sparse, count_nulls
from grantmill.vocabulary import APPROVED_STATUS, CLAIMED_AMOUNT_COLUMNS

TRAINING_SET_KEY = ("agency", "fill_kind")

# Items in this class were never eligible, so their lines carry no training signal.
EXCLUDED_CLASS = "999"

# Identifiers kept in a training set for traceability. They must not be used as features.
ID_COLUMNS = ("n_proj", "n_doc", "n_linha", "ppi", "n_ordem")

# Columns excluded from the line features: identifiers, dates and columns that leak the label.
LINE_NON_FEATURES = (
    *("nif_promotor", "nif_consultora", "nif_fornecedor", "poc_conta"),
    *("ano_cand", "ano_abertura", "data_fatura", "data_pagamento", "data_ppi"),
    *("projs_aprov_prom", "em_amostra", "an_eleg_e", "an_eleg_v"),
    *("classe_grupo", "nome_grupo_cae_proj"),
    *get_role_columns(LINE_ROLES, IDENTITY_FIELDS),
)

# Monetary fields of the company accounts, followed by all amount columns that are normalised together.
MONEY_RATIOS = (
    "volume_negocios",
    "ativo_total",
    "emprestimos_obtidos_passivo_cor",
    "emprestimos_obtidos_passivo_ncor",
    "vab_trabalhador",
)
AMOUNT_COLUMNS = (
    *CLAIMED_AMOUNT_COLUMNS,
    "pg_valor_doc",
    *TOTAL_COLUMNS,
    "investimento_elegivel_aprovado",
    *get_role_columns(LINE_ROLES, MONEY_RATIOS),
)

# Categorical columns dropped after one-hot encoding. Company size is kept because results are later grouped by it.
REPLACED_CATEGORIES = tuple(
    name for name in CATEGORICAL_COLUMNS if name != "dimensao_emp"
)


def get_line_candidates(imputed_df: DataFrame) -> DataFrame:
    """Return the features of lines with a reliable label: sampled lines of approved projects."""
    has_reliable_label = (col("projs_aprov_prom") == APPROVED_STATUS) & (
        col("em_amostra") == 1
    )
    return imputed_df.where(
        has_reliable_label & ~col("classe").eqNullSafe(EXCLUDED_CLASS)
    ).drop(*LINE_NON_FEATURES)


def get_project_candidates(imputed_with_status_df: DataFrame) -> DataFrame:
    """Return the features of approved projects, since only approved projects can be annulled."""
    approved_df = imputed_with_status_df.where(
        col("projs_aprov_prom") == APPROVED_STATUS
    )
    return approved_df.drop(
        "projs_aprov_prom", *get_role_columns(PROJECT_ROLES, IDENTITY_FIELDS)
    )


def select_training_set(rows: DataFrame, agency: str, fill_kind: str) -> DataFrame:
    """Filter to one training set and drop the ``TRAINING_SET_KEY`` columns."""
    return rows.where((col("agency") == agency) & (col("fill_kind") == fill_kind)).drop(
        *TRAINING_SET_KEY
    )


def column_screen(candidates_df: DataFrame) -> DataFrame:
    """List each training set's ``sparse_columns`` and ``foreign_columns`` (other agencies' indicators)."""
    column_name = col("column_name")
    is_foreign = column_name.isin(get_indicator_columns(candidates_df.columns)) & (
        col("n_null") == col("n_rows")
    )
    return (
        count_nulls(candidates_df, TRAINING_SET_KEY)
        .groupBy(*TRAINING_SET_KEY)
        .agg(
            sort_array(
                collect_list(when(is_sparse() & ~is_foreign, column_name))
            ).alias("sparse_columns"),
            sort_array(collect_list(when(is_foreign, column_name))).alias(
                "foreign_columns"
            ),
            count_if(~is_foreign).alias("columns_before"),
            count_if(~is_sparse()).alias("columns_after"),
        )
    )


def drop_sparse_columns_and_null_rows(
    candidates_df: DataFrame, screen_df: DataFrame
) -> dict[tuple, DataFrame]:
    """For each training set, drop the sparse and foreign columns, then any rows that still contain a null."""
    training_sets = {}
    for row in screen_df.collect():
        dense_df = select_training_set(candidates_df, row.agency, row.fill_kind).drop(
            *row.sparse_columns, *row.foreign_columns
        )
        has_null = array_contains(array_of("isnull({0})", dense_df.columns), True)
        training_sets[row.agency, row.fill_kind] = dense_df.where(~has_null)
    return training_sets


def drop_report(
    candidates_df: DataFrame,
    retained_df: DataFrame,
    screen_df: DataFrame,
    key: Sequence[str],
    label_column: str,
) -> DataFrame:
    """Count rows and columns before and after the drops, per training set and label value (including null)."""
    retained_dfs = [retained_df.where(col(label_column).isNotNull())]
    # Retained rows only have a null label if that column was dropped as sparse. Only then is it looked up by key.
    for row in (
        screen_df.where(array_contains("sparse_columns", label_column))
        .select(*TRAINING_SET_KEY)
        .collect()
    ):
        in_training_set = (col("agency") == row.agency) & (
            col("fill_kind") == row.fill_kind
        )
        retained_dfs.append(
            semi_join(
                candidates_df.where(in_training_set),
                retained_df.where(in_training_set),
                key,
            )
        )
    union_inputs = [(candidates_df, False), *((df, True) for df in retained_dfs)]
    flagged_df = union_by_name(
        df.select(*TRAINING_SET_KEY, label_column, lit(is_retained).alias("survives"))
        for df, is_retained in union_inputs
    )
    row_counts_df = flagged_df.groupBy(
        *TRAINING_SET_KEY, col(label_column).alias("label_value")
    ).agg(
        count_if(~col("survives")).alias("rows_before"),
        count_if("survives").alias("rows_after"),
    )
    return left_join(row_counts_df, screen_df.drop("foreign_columns"), TRAINING_SET_KEY)


def encoded(
    rows: DataFrame, categories: Categories, column_names: Mapping[str, str]
) -> DataFrame:
    """One-hot encode the categorical columns of a training set."""
    return one_hot_encode(rows, categories, column_names).drop(*REPLACED_CATEGORIES)


def normalised(rows: DataFrame) -> DataFrame:
    """L2-normalise the amount columns in each row of a training set."""
    existing_columns = set(rows.columns)
    return l2_normalize_rows(
        rows, [name for name in AMOUNT_COLUMNS if name in existing_columns]
    )
