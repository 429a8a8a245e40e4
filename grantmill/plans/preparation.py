"""Stages downstream of the feature table that both targets share: imputation and removal of incomplete data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from grantmill.features import imputation, training_sets
from grantmill.features.accounts import Role
from grantmill.features.training_sets import TRAINING_SET_KEY
from grantmill.operators.guards import SameKeys
from grantmill.operators.nulls import count_nulls
from grantmill.plans.run import Run
from grantmill.vocabulary import AGENCY_KEY


def store_imputed(
    run: Run,
    stage: str,
    features: DataFrame,
    enriched: DataFrame,
    roles: Sequence[Role],
    key: Sequence[str],
) -> None:
    """Store one imputed copy of the stored ``features`` per fill kind, and report null counts before and after.

    ``enriched`` holds the same rows with every column needed to determine why a value is missing. Both fill kinds
    are written to the same files.
    """
    run.report("nulls_before_imputation", count_nulls(features, AGENCY_KEY))
    sentinels = run.store(
        "fill_markers", imputation.compute_sentinel_values(features, roles)
    )
    guard = SameKeys(features, key, copies=len(imputation.FILL_KINDS))
    imputed = run.store(
        stage, imputation.impute(enriched, sentinels, roles, paired=True), guard
    )
    run.report("nulls_after_imputation", count_nulls(imputed, TRAINING_SET_KEY))


def store_complete_rows(
    run: Run, stage: str, candidates: DataFrame, key: Sequence[str], label: str
) -> None:
    """Store each training set without sparse columns and incomplete rows, and report what was dropped."""
    screening = run.store("column_screen", training_sets.column_screen(candidates))
    complete_rows = run.store_parts(
        stage,
        training_sets.drop_sparse_columns_and_null_rows(candidates, screening),
        TRAINING_SET_KEY,
        candidates.schema,
    )
    run.report(
        "drop_report",
        training_sets.drop_report(candidates, complete_rows, screening, key, label),
    )
