"""Graph jobs for projects and applicants connected by shared partners or payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from grantmill.features.applications import get_partners, get_unique_applications
from grantmill.features.lines import has_supplier
from grantmill.features.supplied import get_annulled_projects
from grantmill.operators.graphs import connected_components, find_nearest_sources
from grantmill.operators.joins import left_join, semi_join, match
from grantmill.plans.lines import read_valid_lines
from grantmill.sources.extracts import Extracts
from grantmill.sources.scratch import materialize
from grantmill.vocabulary import (
    AGENCY_KEY,
    COMPANY_KEY,
    PROJECT_KEY,
    PROJECT_SUPPLIER_KEY,
)


def partner_project_groups(
    spark: SparkSession, source_dir: str, agency: str | None = None
) -> DataFrame:
    """Group projects into connected components by shared partners, each labelled with its smallest project ID."""
    partners = get_partners(Extracts(spark, source_dir, agency)["application_details"])
    # Linking each project to its partner's first project gives the same components as linking all pairs.
    first_projects = partners.groupBy(*COMPANY_KEY).agg(
        F.min("n_proj").alias("first_proj")
    )
    edges = materialize(
        left_join(partners, first_projects, COMPANY_KEY).select(
            *PROJECT_KEY, "first_proj"
        )
    )
    components = connected_components(
        edges.toDF("agency", "source", "target"), AGENCY_KEY
    ).toDF(*PROJECT_KEY, "component")

    # Count each partner only at its first project, so it is counted once per group.
    projects = edges.groupBy(*PROJECT_KEY).agg(
        count_if(col("n_proj") == col("first_proj")).alias("new_partners")
    )
    labelled = left_join(projects, components, PROJECT_KEY)
    grouped = materialize(
        labelled.withColumn("component", coalesce("component", "n_proj"))
    )
    group_stats = grouped.groupBy("agency", "component").agg(
        F.min("n_proj").alias("group_proj"),
        count("*").alias("n_projects"),
        F.sum("new_partners").alias("n_partners"),
    )
    return left_join(grouped, group_stats, ["agency", "component"]).select(
        *PROJECT_KEY, "group_proj", "n_projects", "n_partners"
    )


def supply_distance_from_annulled(
    spark: SparkSession, source_dir: str, agency: str | None = None
) -> DataFrame:
    """Count the applicant-to-supplier hops to each reachable company from the nearest annulled project's applicant."""
    extracts = Extracts(spark, source_dir, agency)
    applications = get_unique_applications(extracts["applications"]).rows
    applicants = applications.where(col("nif_promotor").isNotNull()).select(
        *PROJECT_KEY, "nif_promotor"
    )
    project_suppliers = (
        read_valid_lines(extracts)
        .where(has_supplier())
        .select(*PROJECT_SUPPLIER_KEY)
        .distinct()
    )
    payment_edges = match(project_suppliers, applicants, PROJECT_KEY).selectExpr(
        "agency", "nif_promotor AS source", "nif_fornecedor AS target"
    )
    sources = semi_join(
        applicants, get_annulled_projects(extracts["project_features"]), PROJECT_KEY
    )
    distances = find_nearest_sources(
        payment_edges, sources.withColumnRenamed("nif_promotor", "node"), AGENCY_KEY
    )
    return distances.selectExpr(
        "agency", "node AS nif", "n_hops", "origin AS nearest_nif"
    )
