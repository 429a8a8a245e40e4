"""Single-pass approximate profiles. Only fixed-size sketches are shuffled, never the raw values."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lpad,
    posexplode,
    year,
)

from grantmill.functions.tax_numbers import read_tax_number
from grantmill.operators.columns import aggregate_columns
from grantmill.operators.distributions import PERCENTILES
from grantmill.operators.joins import union_by_name
from grantmill.plans.run import Run, RunOptions
from grantmill.sources.extracts import Extracts
from grantmill.vocabulary import AGENCY_KEY, CLAIMED_AMOUNT_COLUMNS, COMPANY_KEY

AMOUNT_COLUMNS = (*CLAIMED_AMOUNT_COLUMNS, "an_eleg_v")
HIGH_CARDINALITY_COLUMNS = (
    "doc_nif",
    "doc_pais",
    "doc_data",
    "pg_valor_doc",
    "poc_conta",
)

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5_000

# HyperLogLog with 2**14 registers has a standard error of 0.8%, and stays compact and exact at low cardinalities.
DISTINCT_PRECISION = 14

# Values with a frequency of at least 0.5% are heavy hitters and those below 0.25% are negligible, so there are at most
# 400 candidates. Tracking 10,000 bounds the count error at 0.03% of the column's size; the threshold is the midpoint.
HEAVY_HITTER_CANDIDATES = 400
MAX_TRACKED_VALUES = 10_000
HEAVY_HITTER_THRESHOLD = 0.00375


def approx_percentiles(
    spark: SparkSession, source_dir: str, agency: str | None = None
) -> DataFrame:
    """Estimate the data dictionary's percentiles for every invoice amount column, with a bounded rank error."""
    quantiles = ", ".join(f"{pct / 100}D" for pct in PERCENTILES)
    sketch_expr = f"percentile_approx({{0}}, array({quantiles}), {PERCENTILE_ACCURACY})"
    lines = Extracts(spark, source_dir, agency)["invoice_lines"]
    column_stats = aggregate_columns(
        lines,
        AGENCY_KEY,
        AMOUNT_COLUMNS,
        {"n_values": "count({0})", "estimates": sketch_expr},
    )
    estimates = column_stats.select(
        "*", posexplode("estimates").alias("place", "estimate")
    )
    pct = lit(list(PERCENTILES))[col("place")]
    return estimates.select(
        "agency", "column_name", pct.alias("pct"), "n_values", "estimate"
    )


def approx_distinct_values(
    spark: SparkSession, source_dir: str, agency: str | None = None
) -> DataFrame:
    """Estimate the distinct count of every column in the invoice and accounts extracts."""
    extracts = Extracts(spark, source_dir, agency)
    # Hash the values first: the HLL sketch does not support doubles or timestamps and ignores empty strings.
    hash_expr = "if({0} IS NULL, NULL, xxhash64({0}))"
    aggregations = {
        "n_filled": "count({0})",
        "approx_distinct": f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {DISTINCT_PRECISION}))",
    }
    tables = {name: extracts[name] for name in ("invoice_lines", "company_accounts")}
    return union_by_name(
        aggregate_columns(
            df, AGENCY_KEY, df.drop("agency").columns, aggregations
        ).select("agency", lit(name).alias("table_name"), "column_name", *aggregations)
        for name, df in tables.items()
    )


def approx_frequent_values(
    spark: SparkSession, source_dir: str, agency: str | None = None
) -> DataFrame:
    """Find heavy hitters in the high-cardinality invoice columns: all values at 0.5% or more, and none below 0.25%."""
    sketch_expr = f"approx_top_k({{0}}, {HEAVY_HITTER_CANDIDATES}, {MAX_TRACKED_VALUES}) FILTER (WHERE {{0}} IS NOT NULL)"
    lines = Extracts(spark, source_dir, agency)["invoice_lines"]
    column_stats = aggregate_columns(
        lines,
        AGENCY_KEY,
        HIGH_CARDINALITY_COLUMNS,
        {"n_values": "count({0})", "top": sketch_expr},
    )
    candidates = column_stats.select(
        "*", inline("top").alias("value_text", "approx_count")
    )
    heavy_hitters = candidates.where(
        col("approx_count") >= col("n_values") * HEAVY_HITTER_THRESHOLD
    )
    return heavy_hitters.select(
        "agency", "column_name", "value_text", "n_values", "approx_count"
    )


def approx_supplier_reach(
    spark: SparkSession, source_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Estimate each supplier's distinct project count, per load year and overall.

    One HLL sketch is stored per supplier and year. The overall estimate comes from their union, which avoids
    a second scan of the invoice lines and counts a project that spans several years only once.
    """
    with Run(spark, source_dir, **options) as run:
        lines = run.extracts["invoice_lines"].withColumn(
            "nif", read_tax_number(col("doc_nif"))
        )
        sketches = (
            lines.where(col("nif").isNotNull())
            .groupBy(*COMPANY_KEY, year("loaded_at").alias("ano"))
            .agg(
                count("*").alias("n_rows"),
                hll_sketch_agg("n_proj", DISTINCT_PRECISION).alias("projects"),
            )
        )
        yearly = run.store("supplier_reach_sketches", sketches)
    overall = yearly.groupBy(*COMPANY_KEY).agg(
        F.sum("n_rows").alias("n_rows"), hll_union_agg("projects").alias("projects")
    )
    period = coalesce(lpad(col("ano").cast("string"), 4, "0"), lit("all"))
    return union_by_name([yearly, overall], allow_missing=True).select(
        *COMPANY_KEY,
        period.alias("period_name"),
        "n_rows",
        hll_sketch_estimate("projects").alias("approx_projects"),
    )
