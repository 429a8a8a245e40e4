"""Load per-project files supplied by other teams and join their columns to the feature tables.

The files come from ``project_features`` or from the run's ``supplied_dir``. With that directory, or with manually
maintained ratio lists, schemas can differ between agencies, so each agency is stored with its own schema.

On a column name collision, both columns are kept: the existing one gets the suffix ``_x`` and the supplied one ``_y``.
Downstream steps expect the library's canonical column names, so they load feature tables with ``read_working_features``.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from grantmill.features.accounts import LINE_ROLES, get_role_columns
from grantmill.features.derived import CATEGORICAL_COLUMNS
from grantmill.features.indicators import TOPICS
from grantmill.features.supplied import build_supplied_table
from grantmill.functions.names import folded, make_unique_name
from grantmill.operators.columns import disambiguate_column_names
from grantmill.operators.guards import Guard, SameKeys
from grantmill.operators.joins import left_join, union_by_name
from grantmill.operators.keys import Resolved, deduplicate_rows
from grantmill.plans.run import Run
from grantmill.session import map_concurrently
from grantmill.sources.buckets import Buckets
from grantmill.sources.locations import Location
from grantmill.sources.schemas import TEXT
from grantmill.sources.stored_table import StoredTable
from grantmill.sources.supplied_files import SuppliedFiles
from grantmill.vocabulary import LINE_KEY, PROJECT_KEY, RATIOS

# Column metadata keys: the file that supplied the column, and the name that downstream steps use for it.
SUPPLIED_BY = "supplied_by"
WORKING_NAME = "working_name"

# Column names reserved by downstream steps, and the prefixes of the columns they generate from data values.
_RESERVED_NAMES = ("fill_kind", "null_columns", "projs_aprov_prom", "survives")
_RESERVED_NAMES += (
    "emp_recente",
    "emp_menos_4_anos_cand",
    "nif_prom_valido",
    "nif_consul_valido",
)
_RESERVED_PREFIXES = ("_", *(f"{name}_" for name in (*CATEGORICAL_COLUMNS, *TOPICS)))

# Joins a table with one row per project onto every row of that project.
JoinFunction = Callable[[DataFrame, DataFrame], DataFrame]


def get_supplied_files(run: Run, origin: str) -> SuppliedFiles | None:
    """Return the supplied CSV files for ``origin``, or None if the run has no ``supplied_dir``."""
    return (
        SuppliedFiles(Location(run.spark, run.supplied_dir), origin, run.agency)
        if run.supplied_dir
        else None
    )


def store_supplied(run: Run, origin: str) -> DataFrame:
    """Deduplicate a supplied file by project, check for conflicting rows, and store it as the ``origin`` stage."""
    if not (files := get_supplied_files(run, origin)):
        return run.store(
            origin,
            run.settle(
                origin, build_supplied_table(run.extracts["project_features"], origin)
            ),
        )
    agency_dfs = files.read()
    base_schema = StructType(
        [
            StructField(name, dtype)
            for name, dtype in {"agency": TEXT, **files.known}.items()
        ]
    )

    def deduplicate_agency(agency: str) -> Resolved:
        df = agency_dfs[agency].select(lit(agency).alias("agency"), "*")
        return deduplicate_rows(
            _with_placeholder_names(df, origin), PROJECT_KEY
        ).materialized()

    results = map_concurrently(run.spark, deduplicate_agency, agency_dfs)
    empty_conflicts = (
        run.spark.createDataFrame([], base_schema).select(*PROJECT_KEY).limit(0)
    )
    run.check(
        f"clashing_{origin}",
        union_by_name(
            [empty_conflicts, *(result.clashes for result in results.values())]
        ),
    )
    deduplicated = {
        agency: result.rows.toDF("agency", *agency_dfs[agency].columns)
        for agency, result in results.items()
    }
    run.store_by_agency(origin, deduplicated, base_schema, lambda _: Guard())
    return run.load(origin)


def get_required_ratios(run: Run, ratios: Sequence[str]) -> list[str]:
    """Return the union of the default ``ratios`` and every agency's own ratio list."""
    agency_ratios = (
        ratio
        for ratio_list in run.extracts.lists.ratios.values()
        for ratio in ratio_list
    )
    return list(dict.fromkeys([*ratios, *agency_ratios]))


def store_with_supplied(
    run: Run,
    stage: str,
    features: DataFrame,
    supplied: Mapping[str, StoredTable],
    ratios: Sequence[str],
    guard: SameKeys,
    join: JoinFunction = lambda left, right: left_join(left, right, PROJECT_KEY),
    buckets: Buckets | None = None,
) -> None:
    """Join the columns of the ``supplied`` stages to ``features`` and store the result.

    ``features`` must contain every ratio from ``get_required_ratios``. An agency with its own ratio list keeps only
    those ratios; the others keep ``ratios``. ``buckets`` applies only if all agencies share one schema.
    """
    ratio_lists = run.extracts.lists.ratios
    agencies = (run.supplied_dir or ratio_lists) and [
        name for (name,) in guard.origin.select("agency").distinct().collect()
    ]
    if not agencies:
        joined_df = _join_supplied_columns(
            features, {name: table.read() for name, table in supplied.items()}, join
        )
        run.store(stage, joined_df, guard, buckets=buckets)
        return

    def build_agency_table(agency: str) -> DataFrame:
        drop_columns = get_role_columns(
            LINE_ROLES,
            [name for name in RATIOS if name not in ratio_lists.get(agency, ratios)],
        )
        df = features.where(col("agency") == agency).drop(*drop_columns)
        return _join_supplied_columns(
            df,
            {name: table.of(agency).read() for name, table in supplied.items()},
            join,
        )

    agency_dfs = map_concurrently(run.spark, build_agency_table, agencies)
    run.store_by_agency(
        stage,
        agency_dfs,
        features.schema,
        lambda agency: guard.where(col("agency") == agency),
    )


def read_working_features(run: Run, stage: str) -> DataFrame:
    """Read a stored feature table, restoring the library's canonical column names.

    A supplied column whose name would collide with one used downstream is prefixed with ``supplied_``.
    """
    return run.table(stage).read(
        lambda df: df.withColumnsRenamed(
            {
                field.name: field.metadata[WORKING_NAME]
                for field in df.schema
                if WORKING_NAME in field.metadata
            }
        )
    )


def _join_supplied_columns(
    features: DataFrame, supplied: Mapping[str, DataFrame], join: JoinFunction
) -> DataFrame:
    """Join each supplied file's columns, recording their origin and working name in the column metadata."""
    df, names = features, features.columns
    canonical_names, metadata = dict(enumerate(names)), [{} for _ in names]
    for origin, supplied_df in supplied.items():
        new_columns = supplied_df.drop(*PROJECT_KEY).columns
        if origin == "annulments":
            canonical_names[len(names)] = new_columns[0]
        df, names = join(
            df, _with_placeholder_names(supplied_df, origin)
        ), disambiguate_column_names(names, new_columns, LINE_KEY)
        metadata += [{SUPPLIED_BY: origin} for _ in new_columns]
    reserved = {*map(folded, canonical_names.values()), *_RESERVED_NAMES}
    for index, name in enumerate(names):
        if index not in canonical_names and (
            folded(name) in reserved or folded(name).startswith(_RESERVED_PREFIXES)
        ):
            metadata[index][WORKING_NAME] = make_unique_name(
                f"supplied_{name}", "_", names
            )
        elif canonical_names.get(index, name) != name:
            metadata[index][WORKING_NAME] = canonical_names[index]
    renamed_df = df.toDF(*names)
    return renamed_df.to(
        StructType(
            [
                StructField(c.name, c.dataType, True, meta)
                for c, meta in zip(renamed_df.schema, metadata)
            ]
        )
    )


def _with_placeholder_names(df: DataFrame, origin: str) -> DataFrame:
    """Rename non-key columns to positional placeholders so that supplied headers cannot collide with library columns."""
    return df.toDF(
        *PROJECT_KEY,
        *(f"_{origin}_{index}" for index in range(len(PROJECT_KEY), len(df.columns))),
    )
