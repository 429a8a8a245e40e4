"""Project-level features supplied by other teams: annulments and text metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from grantmill.operators.keys import Resolved, deduplicate_rows
from grantmill.vocabulary import ANNULMENT_COLUMNS, PROJECT_KEY, TEXT_METRIC_COLUMNS

COLUMNS_BY_ORIGIN = {
    "annulments": ANNULMENT_COLUMNS,
    "text_lines": TEXT_METRIC_COLUMNS,
    "text_annulments": TEXT_METRIC_COLUMNS,
}


def get_supplied_rows(project_features: DataFrame, origin: str) -> DataFrame:
    """Return all rows from the source file identified by ``origin``."""
    return project_features.where(col("origem") == origin)


def build_supplied_table(project_features: DataFrame, origin: str) -> Resolved:
    """Return the columns of one source file, deduplicated to one row per project."""
    return deduplicate_rows(
        get_supplied_rows(project_features, origin), PROJECT_KEY
    ).select(*COLUMNS_BY_ORIGIN[origin])


def get_annulled_projects(project_features: DataFrame) -> DataFrame:
    """Return the distinct keys of projects flagged as annulled in at least one row."""
    return (
        get_supplied_rows(project_features, "annulments")
        .where(col("anulado") == 1)
        .select(*PROJECT_KEY)
        .distinct()
    )
