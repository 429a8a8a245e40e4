"""Operators for wide tables that avoid per-column overhead at every step."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode
from pyspark.sql.types import DataType, DecimalType, DoubleType, IntegerType, LongType

from grantmill.functions.names import (
    array_of,
    folded,
    make_unique_name,
    label_of,
    to_safe_column_names,
    text_array,
)
from grantmill.operators.joins import union_by_name

# When an added column's name collides with an existing one, both columns are kept with these suffixes.
OWN_SUFFIX, ADDED_SUFFIX = "_x", "_y"

# Maps each numeric type to the types that can be upcast to it without loss.
_LOSSLESS_UPCASTS = {
    LongType(): {IntegerType()},
    DoubleType(): {IntegerType()},
    DecimalType(38): {IntegerType(), LongType()},
}


def aggregate_columns(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    measures: Mapping[str, str],
) -> DataFrame:
    """Compute ``measures`` per group and ``column_name``. Each is a SQL aggregate with ``{0}`` as the column.

    Aggregation runs before the unpivot, so the input rows are never multiplied by the number of columns.
    """
    fields = ", ".join(f"{sql} AS {name}" for name, sql in measures.items())
    aggregated = df.groupBy(*group_cols).agg(
        array_of(f"struct({fields})", columns).alias("entries")
    )
    entries = aggregated.select(
        *group_cols, posexplode("entries").alias("position", "entry")
    )
    return entries.select(
        *group_cols,
        text_array(columns)[col("position")].alias("column_name"),
        "entry.*",
    )


def disambiguate_column_names(
    existing: Sequence[str], added: Sequence[str], key: Sequence[str] = ()
) -> list[str]:
    """Return the ``existing`` column names followed by the ``added`` ones, suffixing any that collide.

    Names are compared case-insensitively. If a suffixed name is also taken, the suffix is appended again.
    Existing ``key`` columns keep their names.
    """
    collisions = set(map(folded, existing)) & set(map(folded, added))
    names = []
    for columns, suffix, preserved in (
        (existing, OWN_SUFFIX, key),
        (added, ADDED_SUFFIX, ()),
    ):
        for name in columns:
            needs_suffix = folded(name) in collisions and name not in preserved
            names.append(
                make_unique_name(name, suffix, [*existing, *added, *names])
                if needs_suffix
                else name
            )
    return names


def union_by_label(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames whose column names and types were derived independently.

    Columns are aligned by exact label. Values are preserved: if none of a label's types can hold the others
    losslessly, such as numeric and string, each type gets its own column, the second suffixed with ``~2``.
    """
    if len(dfs) == 1:
        return dfs[0]
    types_by_label = defaultdict(dict)
    for field in (field for df in dfs for field in df.schema.toNullable()):
        types_by_label[label_of(field.name)].setdefault(field.dataType)
    names = to_safe_column_names(types_by_label)
    used_names = set(map(folded, names.values()))
    output_names: dict[tuple[str, DataType], str] = {}
    for label, (first_type, *other_types) in types_by_label.items():
        can_upcast = any(
            {first_type, *other_types} <= {dtype, *narrower}
            for dtype, narrower in _LOSSLESS_UPCASTS.items()
        )
        output_names[label, first_type] = names[label]
        for dtype in other_types:
            unused_names = (
                f"{names[label]}~{n}"
                for n in count(2)
                if folded(f"{names[label]}~{n}") not in used_names
            )
            output_names[label, dtype] = (
                names[label] if can_upcast else next(unused_names)
            )
            used_names.add(folded(output_names[label, dtype]))
    renamed = (
        df.toDF(
            *(
                output_names[label_of(c.name), c.dataType]
                for c in df.schema.toNullable()
            )
        )
        for df in dfs
    )
    return union_by_name(renamed, allow_missing=True)
