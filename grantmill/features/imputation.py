"""Impute accounts features that are missing for a known reason. Other nulls are preserved.

There are two fill kinds. ``zero`` uses 0. ``mean`` uses a sentinel value, the column's minimum minus its mean,
so that a model can distinguish imputed values from observed ones.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, transform

from grantmill.errors import TableSchemaError
from grantmill.features.accounts import (
    APPLICANT,
    IDENTITY_FIELDS,
    LAGS,
    Role,
    get_role_columns,
)
from grantmill.functions.names import text_array
from grantmill.operators.columns import aggregate_columns
from grantmill.operators.joins import left_join, union_by_name
from grantmill.operators.nulls import fill_nulls_where
from grantmill.vocabulary import AGENCY_KEY, HISTORY_RATIOS, RATIOS

MARKER_FILL, ZERO_FILL = FILL_KINDS = ("mean", "zero")

# Per-role conditions that explain missing financial data, in addition to the accounts being missing altogether.
FILL_CONDITIONS_BY_ROLE = {
    "prom": "emp_recente = 1 OR nif_prom_valido = 0",
    "consul": "nif_consul_valido = 0",
    "fornec": "nif_fornec_valido = 0 OR tipo_fornec_estrangeiro = 1",
}
SHORT_HISTORY_CONDITION = "emp_menos_4_anos_cand = 1"


def get_fill_conditions(
    columns: Sequence[str], roles: Sequence[Role]
) -> dict[str, str]:
    """Map each accounts column to the SQL condition under which its nulls are filled."""
    history_columns = get_role_columns(roles, HISTORY_RATIOS)
    if missing_columns := [name for name in history_columns if name not in columns]:
        raise TableSchemaError(
            f"imputation needs all {len(history_columns)} history ratio columns, but lacks {missing_columns}"
        )
    conditions = {}
    for role in roles:
        role_condition = " OR ".join(
            [
                FILL_CONDITIONS_BY_ROLE[role.name],
                *(f"{name} = 1" for name in role.missing_flags),
            ]
        )
        conditions |= {
            name: role_condition
            for name in role.columns((*IDENTITY_FIELDS, *RATIOS))
            if name in columns
        }
        if role == APPLICANT:
            conditions |= dict.fromkeys(
                role.columns(HISTORY_RATIOS),
                f"{role_condition} OR {SHORT_HISTORY_CONDITION}",
            )
    return conditions


def compute_sentinel_values(features: DataFrame, roles: Sequence[Role]) -> DataFrame:
    """Compute the sentinel (minimum minus mean) as ``marker`` for each agency and ratio column of a stored feature table."""
    ratios = [
        ratio for ratio in RATIOS if roles[0].column(ratio, LAGS[0]) in features.columns
    ]
    # Every role and lag has the same ratios, so stack them and run a single narrow aggregation.
    stacked = union_by_name(
        features.selectExpr(
            "agency",
            f"'{role.column('%s', lag)}' AS name_pattern",
            *(f"{role.column(ratio, lag)} AS {ratio}" for ratio in ratios),
        )
        for role in roles
        for lag in LAGS
    )
    sentinels = aggregate_columns(
        stacked, ["agency", "name_pattern"], ratios, {"marker": "min({0}) - avg({0})"}
    )
    return sentinels.selectExpr(
        "agency", "replace(name_pattern, '%s', column_name) AS column_name", "marker"
    )


def impute(
    features: DataFrame,
    sentinels: DataFrame,
    roles: Sequence[Role],
    *,
    paired: bool = False,
) -> DataFrame:
    """Return each row once per ``fill_kind``, imputed with its agency's ``sentinels`` or with 0.

    If ``paired``, the two variants of a row are adjacent, so that their shared values compress well in a single file.
    """
    conditions = get_fill_conditions(features.columns, roles)
    ratios = [name for name in get_role_columns(roles, RATIOS) if name in conditions]
    sentinel_maps = sentinels.groupBy("agency").agg(
        expr("map_from_entries(collect_list((column_name, marker))) AS own")
    )
    sentinel_array = transform(text_array(ratios), lambda name: col("own")[name]).alias(
        "_markers"
    )
    joined = left_join(
        features, sentinel_maps.select("agency", sentinel_array), AGENCY_KEY
    )
    zero_fills = dict.fromkeys(conditions, "0")
    sentinel_fills = zero_fills | {
        name: f"_markers[{index}]" for index, name in enumerate(ratios)
    }
    if paired:
        exploded = joined.select(explode(lit(list(FILL_KINDS))).alias("fill_kind"), "*")
        conditional_fills = {
            name: f"if(fill_kind = '{MARKER_FILL}', {sentinel}, 0)"
            for name, sentinel in sentinel_fills.items()
        }
        return fill_nulls_where(exploded, conditions, conditional_fills).drop(
            "_markers"
        )
    # Emit one fill kind at a time so that the writer does not switch between two wide files on every row.
    imputed_by_kind = {
        MARKER_FILL: fill_nulls_where(joined, conditions, sentinel_fills).drop(
            "_markers"
        ),
        ZERO_FILL: fill_nulls_where(features, conditions, zero_fills),
    }
    return union_by_name(
        df.withColumn("fill_kind", lit(kind)) for kind, df in imputed_by_kind.items()
    )
