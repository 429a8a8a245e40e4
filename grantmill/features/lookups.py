"""Manually maintained lookup tables. If a key has several entries, the last one takes precedence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from grantmill.operators.joins import left_join
from grantmill.operators.keys import get_last_row_per_key
from grantmill.vocabulary import LINE_KEY, PATCHABLE_DATE_COLUMNS

PATCH_KEY = (*LINE_KEY, "n_doc")


def entries(lookups: DataFrame, lookup_name: str) -> DataFrame:
    """Return all entries of one lookup table, including overridden ones."""
    return lookups.where(col("lista") == lookup_name)


def get_activity_groups(lookups: DataFrame) -> DataFrame:
    """Map each activity code ``cae`` to its ``grupo`` and that group's current name, ``nome_grupo``."""
    groups = _get_latest_entries(lookups, "cae", ["codigo"], "grupo").withColumnRenamed(
        "codigo", "cae"
    )
    group_names = _get_latest_entries(
        lookups, "cae", ["grupo"], "texto"
    ).withColumnRenamed("texto", "nome_grupo")
    return left_join(groups, group_names, ["grupo"])


def get_regions(lookups: DataFrame) -> DataFrame:
    """Map each municipality ``codigo`` to its region ``texto``."""
    return _get_latest_entries(lookups, "nuts", ["codigo"], "texto")


def get_date_typos(lookups: DataFrame) -> DataFrame:
    """Map each mistyped date ``codigo`` to ``fix``, a struct that distinguishes a null replacement from no entry."""
    return _get_latest_entries(lookups, "typo", ["codigo"], "texto").select(
        "codigo", struct("texto").alias("fix")
    )


def get_date_patches(lookups: DataFrame) -> DataFrame:
    """Return one row per patched line, with a ``fix_<column>`` struct for each manually overridden date."""
    patches = _get_latest_entries(lookups, "patch", [*PATCH_KEY, "codigo"], "texto")
    return patches.groupBy(*PATCH_KEY).agg(
        *(
            F.max(when(col("codigo") == name, struct("texto"))).alias(f"fix_{name}")
            for name in PATCHABLE_DATE_COLUMNS
        )
    )


def _get_latest_entries(
    lookups: DataFrame, lookup_name: str, key: Sequence[str], value_column: str
) -> DataFrame:
    all_entries = entries(lookups, lookup_name).select(*key, value_column, "entry_no")
    return get_last_row_per_key(all_entries, key, "entry_no").drop("entry_no")
