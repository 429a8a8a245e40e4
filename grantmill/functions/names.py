"""Helpers for column names and multi-column expressions."""

import json
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit, transform


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def array_of(template: str, columns: Iterable[str]) -> Column:
    """Build an array by applying a SQL ``template`` to each column, as in ``array_of("count({0})", names)``.

    Tables here have hundreds of columns, and a single SQL expression needs one JVM call instead of thousands.
    """
    return expr(
        "array(" + ", ".join(template.format(quoted(name)) for name in columns) + ")"
    )


def text_array(values: Iterable[str]) -> Column:
    """Build a literal string array that is passed to the JVM in one call, bypassing the SQL parser."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def number_array(values: Iterable[float | None]) -> Column:
    """Build a literal double array that is passed to the JVM in one call."""
    return from_json(lit(json.dumps(list(values))), "array<double>")


def folded(name: str) -> str:
    """Case-fold a name so that names Spark treats as identical compare equal."""
    return name.upper().casefold()


def make_unique_name(name: str, suffix: str, existing_names: Iterable[str]) -> str:
    """Append ``suffix`` to ``name`` until it no longer collides with ``existing_names``, ignoring case."""
    used_names = set(map(folded, existing_names))
    while folded(name) in used_names:
        name += suffix
    return name


def to_safe_column_names(labels: Iterable[str]) -> dict[str, str]:
    """Map labels found in the data to safe column names; ``label_of`` is the inverse.

    Labels are used unchanged, with two exceptions. Spark and most other readers reject names that differ
    only by case, so later duplicates get a suffix: ``~2``, ``~3`` and so on. Spark's SQL parser also expands
    ``${...}`` even inside backticks, so it is escaped by inserting ``~`` after the dollar sign.
    """
    used_names: set[str] = set()
    names_by_label = {}
    for label in sorted(set(labels)):
        name = base_name = re.sub(r"\$(?=~*\{)", "$~", label)
        suffix_number = 1
        while folded(name) in used_names or label_of(name) != label:
            suffix_number += 1
            name = f"{base_name}~{suffix_number}"
        used_names.add(folded(name))
        names_by_label[label] = name
    return names_by_label


def label_of(name: str) -> str:
    """Return the original label for a name generated by ``to_safe_column_names``."""
    return re.sub(r"\$~(?=~*\{)", "$", re.sub(r"~[0-9]+\Z", "", name))


def labels_where(template: str, columns: Iterable[str]) -> Column:
    """Return the original labels of the columns that satisfy a SQL predicate on ``{0}``, in code point order."""
    sorted_columns = sorted(columns, key=label_of)
    indices_sql = ", ".join(
        f"if({template.format(quoted(name))}, {index}, NULL)"
        for index, name in enumerate(sorted_columns)
    )
    all_labels = text_array(map(label_of, sorted_columns))
    return transform(
        expr(f"array_compact(cast(array({indices_sql}) AS array<int>))"),
        lambda index: all_labels[index],
    )
