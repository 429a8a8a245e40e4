"""Graph jobs for suppliers that co-occur in the same projects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from grantmill.features.lines import (
    build_first_cooccurrence_flags,
    has_supplier,
    get_supplier_memberships,
)
from grantmill.functions.flags import flag
from grantmill.operators.graphs import connected_components
from grantmill.operators.joins import left_join, match
from grantmill.operators.pairs import Links, count_companions, count_shared_groups
from grantmill.plans.lines import read_valid_lines
from grantmill.sources.extracts import Extracts
from grantmill.sources.scratch import materialize
from grantmill.vocabulary import AGENCY_KEY, SUPPLIER_KEY

# Two suppliers are linked if their shared projects make up at least 1 / RING_SHARE_DIVISOR of each one's projects.
RING_SHARE_DIVISOR = 5


def supplier_pairs(
    spark: SparkSession, source_dir: str, agency: str | None = None
) -> DataFrame:
    """Return every pair of co-occurring suppliers, in both orders, with its shared project count.

    The output lists all pairs, so it is quadratic in the number of suppliers per project. No feature or
    other job depends on it.
    """
    memberships = materialize(
        get_supplier_memberships(read_valid_lines(Extracts(spark, source_dir, agency)))
    )
    return count_shared_groups(memberships, AGENCY_KEY).select(
        "agency",
        expr("stack(2, x, y, y, x)").alias("nif_x", "nif_y"),
        col("n_shared").alias("n_projects"),
        flag(col("n_shared") > 1).alias("is_repeated"),
    )


def supplier_pair_flags(
    spark: SparkSession, source_dir: str, agency: str | None = None
) -> DataFrame:
    """Count each supplier's co-occurring suppliers and flag multiple shared projects with the first or any of them."""
    memberships = materialize(
        get_supplier_memberships(read_valid_lines(Extracts(spark, source_dir, agency)))
    )
    counts = count_companions(memberships, AGENCY_KEY).withColumnRenamed(
        "member", "nif_fornecedor"
    )
    return left_join(
        build_first_cooccurrence_flags(memberships), counts, SUPPLIER_KEY
    ).select(
        *SUPPLIER_KEY,
        "first_companion",
        "n_companions",
        "pares_fornc_dif_projs",
        flag(col("has_repeated")).alias("any_repeated"),
    )


def supplier_rings(
    spark: SparkSession, source_dir: str, agency: str | None = None
) -> DataFrame:
    """Find rings: connected components of suppliers sharing at least two projects and 20% of each one's projects."""
    lines = read_valid_lines(Extracts(spark, source_dir, agency))
    return find_rings(
        materialize(get_supplier_memberships(lines.where(has_supplier())))
    )


def find_rings(memberships: DataFrame) -> DataFrame:
    """Return each linked supplier's degree, with its ring's smallest supplier ID, size and shared project count."""
    links = Links.among(memberships, AGENCY_KEY, RING_SHARE_DIVISOR)
    members = connected_components(links.spanning_edges, AGENCY_KEY).withColumnRenamed(
        "node", "member"
    )
    member_key = ["agency", "member"]
    ring_key = ["agency", "component"]
    ring_sizes = members.groupBy(*ring_key).agg(
        F.min("member").alias("ring_nif"), count("*").alias("ring_size")
    )
    members_per_project = (
        match(memberships, members, member_key)
        .groupBy(*ring_key, "group")
        .agg(count("*").alias("n_present"))
    )
    project_counts = members_per_project.groupBy(*ring_key).agg(
        count_if(col("n_present") > 1).alias("ring_projects")
    )
    return left_join(
        left_join(members, links.per_member, member_key),
        left_join(ring_sizes, project_counts, ring_key),
        ring_key,
    ).selectExpr(
        "agency",
        "member AS nif_fornecedor",
        "n_links",
        "ring_nif",
        "ring_size",
        "ring_projects",
    )
