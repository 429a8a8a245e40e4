"""Pivot typologies and priority domains into one 0/1 indicator column per distinct value.

Each agency only has indicators for its own values. In a table with several agencies, an indicator
is null in the rows of any agency that does not have that value.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from grantmill.features.applications import filter_by_topic
from grantmill.functions.flags import flag
from grantmill.functions.names import to_safe_column_names
from grantmill.operators.encoding import (
    category_values,
    collect_categories,
    labels,
    pivot_flags,
)
from grantmill.vocabulary import AGENCY_KEY

# Each topic's values are in the column of the same name.
TYPOLOGY, DOMAIN = TOPICS = ("tipologia", "dominio")


def get_indicator_columns(
    columns: Iterable[str], topics: Sequence[str] = TOPICS
) -> list[str]:
    """Return the names in ``columns`` that are indicator columns."""
    return [
        name
        for name in columns
        if name.startswith(tuple(f"{prefix}_" for prefix in topics))
    ]


@dataclass(frozen=True)
class Indicators:
    """Mapping from category value to indicator column name, per agency and topic."""

    names: Mapping[tuple[str, str], Mapping[str, str]]

    @classmethod
    def found_in(cls, details: DataFrame) -> "Indicators":
        """Build the indicators from the distinct values in the application details."""
        topic_values = details.where(col("topico").isin(*TOPICS)).withColumns(
            {topic: when(col("topico") == topic, col(topic)) for topic in TOPICS}
        )
        categories_by_agency = collect_categories(
            category_values(topic_values, AGENCY_KEY, TOPICS)
        )
        column_by_label = to_safe_column_names(
            label
            for categories in categories_by_agency.values()
            for label in labels(categories)
        )
        return cls(
            {
                (agency, topic): {
                    value: column_by_label[f"{topic}_{value}"] for value in values
                }
                for (agency,), categories in categories_by_agency.items()
                for topic, values in categories.items()
            }
        )

    def wide_tables(self, details: DataFrame) -> dict[tuple[str, str], DataFrame]:
        """Return a pivoted table per agency and topic, with one row for each project that has the topic.

        A domain is flagged whenever it is listed; a typology must also be selected.
        """
        selected_flag = flag((col("topico") == DOMAIN) | col("selecao").isNotNull())
        tables = {}
        for (agency, topic), columns in self.names.items():
            topic_rows = filter_by_topic(details, topic).where(
                (col("agency") == agency) & col(topic).isNotNull()
            )
            tables[agency, topic] = pivot_flags(
                topic_rows, ["n_proj"], topic, selected_flag, columns
            )
        return tables
