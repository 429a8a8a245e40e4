"""Tests for the physical plan properties that scalability depends on."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from grantmill.networks.suppliers import find_rings
from grantmill.operators.joins import left_join
from grantmill.operators.ordering import (
    max_rows_per_group,
    with_running_totals,
    top_n_per_group,
)
from grantmill.operators.pairs import Links, count_companions
from grantmill.plans.applications import funding_mix
from grantmill.plans.lines import line_flags
from tests.support import to_sorted_tuples


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    return spark.range(300_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id div 10) AS k", "xxhash64(id) AS v"
    )


def test_skew_join_applies_when_aggregates_are_joined_back(
    configure, hot_rows, plan_of
):
    # Scale the AQE thresholds down to match the test data size.
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        }
    )
    joined_df = left_join(
        hot_rows, hot_rows.groupBy("k").agg(F.max("v").alias("high")), ["k"]
    )
    joined_df = left_join(
        joined_df, hot_rows.groupBy("k").agg(F.min("v").alias("low")), ["k"]
    )
    result_df = (
        joined_df.groupBy("k")
        .agg(expr("count_if(v BETWEEN low AND high) AS n"))
        .groupBy()
        .sum("n")
    )
    assert result_df.collect()[0][0] == 300_000
    assert plan_of(result_df).count("Join(skew=true)") == 2


def test_running_totals_spread_hot_key_across_partitions(many_partitions, hot_rows):
    totals_df = with_running_totals(
        hot_rows.where("k = 0"), ["k"], ["v"], {"rows": lit(1)}
    )
    assert (
        totals_df.groupBy(spark_partition_id())
        .agg(F.max("running_rows"))
        .distinct()
        .count()
        > 2
    )


def test_window_group_limit_is_applied_before_shuffle(hot_rows, plan_of):
    for limited_df in (
        top_n_per_group(hot_rows, ["k"], ["v"], 2),
        max_rows_per_group(hot_rows, ["k"], col("v")),
    ):
        assert re.search("WindowGroupLimit.*Partial", plan_of(limited_df))


def test_group_containing_all_members_avoids_pair_explosion(spark):
    # Enumerating the pairs in group -1 would produce five billion rows.
    members_df = spark.range(100_000).selectExpr(
        "'s' AS scope", "explode(array(-1L, id div 2)) AS group", "id AS member"
    )
    counts_df = (
        count_companions(members_df, ["scope"])
        .groupBy("n_companions", "has_repeated")
        .count()
    )
    assert to_sorted_tuples(counts_df) == [(99_999, True, 100_000)]
    assert to_sorted_tuples(
        Links.among(members_df, ["scope"]).per_member.groupBy("n_links").count()
    ) == [(1, 100_000)]


def test_two_hot_projects_with_same_suppliers_avoid_pair_explosion(spark):
    # Each of the 100,000 suppliers belongs to both hot projects and to a small project with one other supplier.
    projects_expr = "explode(array(-1L, -2L, id div 2)) AS group"
    members_df = spark.range(100_000).selectExpr(
        "'a' AS agency", projects_expr, "id AS member"
    )
    counts_df = (
        count_companions(members_df, ["agency"])
        .groupBy("n_companions", "has_repeated")
        .count()
    )
    assert to_sorted_tuples(counts_df) == [(99_999, True, 100_000)]
    rings_df = (
        find_rings(members_df)
        .groupBy("n_links", "ring_nif", "ring_size", "ring_projects")
        .count()
    )
    assert to_sorted_tuples(rings_df) == [(99_999, 0, 100_000, 50_002, 100_000)]


@pytest.fixture(scope="module")
def projects_of() -> np.ndarray:
    """Return one bitmask per supplier, randomly assigning 50,000 suppliers to 20 large projects."""
    return (np.random.default_rng(1).random((50_000, 20)) < 0.3) @ (
        1 << np.arange(20, dtype=np.int32)
    )


@pytest.fixture(scope="module")
def overlapping_projects(spark, projects_of) -> DataFrame:
    members, groups = np.nonzero(projects_of[:, None] >> np.arange(20) & 1)
    return spark.createDataFrame(
        pa.table({"group": groups, "member": members})
    ).selectExpr("'a' AS agency", "*")


def test_counts_companions_in_large_randomly_overlapping_projects(
    projects_of, overlapping_projects
):
    # Enumerating all co-occurrences would produce over two billion rows.
    expected = []
    for member in np.flatnonzero(projects_of):
        n_shared = np.bitwise_count(projects_of & projects_of[member])
        expected.append(
            (
                "a",
                member,
                np.count_nonzero(n_shared) - 1,
                np.count_nonzero(n_shared > 1) > 1,
            )
        )
    assert (
        to_sorted_tuples(count_companions(overlapping_projects, ["agency"])) == expected
    )


def test_finds_rings_in_large_randomly_overlapping_projects(
    projects_of, overlapping_projects
):
    min_shared, expected = np.maximum(2, (np.bitwise_count(projects_of) + 4) // 5), []
    for member, project_mask in enumerate(projects_of):
        n_links = (
            np.count_nonzero(
                np.bitwise_count(projects_of & project_mask)
                >= np.maximum(min_shared, min_shared[member])
            )
            - 1
        )
        expected += [(member, n_links)] if n_links > 0 else []
    actual = to_sorted_tuples(
        find_rings(overlapping_projects),
        "nif_fornecedor",
        "n_links",
        "ring_size",
        "ring_projects",
    )
    assert actual == [(*row, len(expected), 20) for row in expected]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward, plan_of):
    plan = plan_of(funding_mix(spark, awkward, agency="a"), "formatted")
    assert "EqualTo(agency,a)" in plan and "In(rubrica" in plan
    assert "rubrica_d" not in plan


def test_columns_used_only_for_conflict_detection_are_not_shuffled(
    spark, awkward, configure, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    exchange_inputs = re.findall(
        r"Exchange\nInput.*", plan_of(line_flags(spark, awkward), "formatted")
    )
    assert exchange_inputs and not any(
        "quit_data" in columns for columns in exchange_inputs
    )
