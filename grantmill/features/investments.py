"""The approved investment of a project and the expense classes of its items."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from grantmill.features.documents import get_current_rows
from grantmill.features.line_joins import join_within_project
from grantmill.operators.keys import Resolved, deduplicate_rows
from grantmill.vocabulary import DEFAULT_AGENCY, PROJECT_KEY

# Expense groups and the class codes that belong to them, by agency.
CLASS_GROUPS_A = {
    "Construção / Remodelação de Edifícios": (411, 412),
    "Estudos, Diagnósticos, Licenças e Serviços de Engenharia": (
        220,
        320,
        331,
        332,
        333,
        334,
        335,
    ),
    "Máquinas e Equipamentos": (110,),
    "Software e Equipamentos Informáticos": (120, 230),
}
CLASS_GROUPS_B = {
    "Campanhas": (330,),
    "Contratacao de Técnicos": (130,),
    "Estudos e Diagnósticos": (352,),
    "Feiras e Exposicoes": (211, 212, 221, 222, 231, 232),
    "Presença na Web": (381, 382, 383),
    "Prospeção": (311, 312, 313, 321, 322, 323, 324),
}
OTHER_EXPENSES = "Outras Despesas"


def approved_investment(expense_reviews: DataFrame) -> Resolved:
    """Return each project's eligible investment from its current document."""
    headers = deduplicate_rows(get_current_rows(expense_reviews), PROJECT_KEY)
    return headers.select(
        "n_doc", col("elegivel").alias("investimento_elegivel_aprovado")
    )


def get_current_items(investment_lines: DataFrame) -> Resolved:
    """Return the current investment items with their class and expense group. A null item number is a valid key."""
    expense_group = when(
        col("agency") == DEFAULT_AGENCY, _expense_group_name(CLASS_GROUPS_A)
    ).otherwise(_expense_group_name(CLASS_GROUPS_B))
    items = deduplicate_rows(
        get_current_rows(investment_lines), (*PROJECT_KEY, "n_ordem")
    )
    return items.select("n_doc", "classe", expense_group.alias("classe_grupo"))


def with_items(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Add the class and expense group of each line's investment item, matched within the same document version."""
    return join_within_project(
        lines, items, (*PROJECT_KEY, "n_doc", "n_ordem"), null_safe=True
    )


def _expense_group_name(codes_by_group: Mapping[str, Sequence[int]]) -> Column:
    cases = (
        when(col("classe").isin(*codes), name) for name, codes in codes_by_group.items()
    )
    return coalesce(*cases, lit(OTHER_EXPENSES))
