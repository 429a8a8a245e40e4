"""Compute the co-occurrence of members in groups.

Every function takes *memberships*: distinct rows of the ``scope`` columns, ``group`` and ``member``.
A member's *companions* are the other members of its groups. Members of different scopes are never paired.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from grantmill.operators.bitmaps import LargeGroupBitmaps
from grantmill.operators.joins import left_join, semi_join, match, spread, union_by_name
from grantmill.operators.ordering import top_n_per_group
from grantmill.sources.scratch import materialize

BLOCK_SIZE = 256


def find_first_companions(memberships_df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Find each member's smallest companion and the number of groups they share.

    Returns ``member``, ``first_companion`` and ``n_shared``. No pairs need to be generated: in any group that a
    member shares with its first companion, that companion is the group's smallest or second smallest member.
    """
    smallest_df = (
        top_n_per_group(memberships_df, [*scope, "group"], ["member"], 2)
        .groupBy(*scope, "group")
        .agg(
            F.min("member").alias("smallest"),
            F.max(when(col("place") == 2, col("member"))).alias("second"),
        )
    )
    companion = when(col("member") == col("smallest"), col("second")).otherwise(
        col("smallest")
    )
    grouped = left_join(memberships_df, smallest_df, [*scope, "group"]).groupBy(
        *scope, "member", companion.alias("other")
    )
    return (
        grouped.count()
        .groupBy(*scope, "member")
        .agg(
            F.min("other").alias("first_companion"),
            coalesce(min_by("count", "other"), lit(0)).alias("n_shared"),
        )
    )


def count_companions(
    memberships_df: DataFrame, scope: Sequence[str], block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each member's distinct ``n_companions``, and ``has_repeated`` if any shares two or more of its groups.

    Large groups are unioned as bitmaps. The sizes of the small groups account for all remaining co-occurrences,
    so only the pairs that are counted more than once have to be found and corrected for.
    """
    index = _CooccurrenceIndex(memberships_df, scope, None, block_size)
    small_counts_df = index.memberships.selectExpr(
        *scope, "member", "if(is_large, 0, group_size - 1) AS n"
    )
    corrections_df = index.repeated_pairs().selectExpr(
        *scope,
        "explode(array(x, y)) AS member",
        "int(n_large = 0) - n_small AS n",
        "true AS has_repeated",
    )
    partial_dfs = [small_counts_df, corrections_df]
    if index.has_large:
        partial_dfs.append(LargeGroupBitmaps(index.in_large, scope).companions())
        partial_dfs.append(
            find_repeat_cooccurring_members(index.in_large, scope).withColumn(
                "has_repeated", lit(True)
            )
        )
    return (
        union_by_name(partial_dfs, allow_missing=True)
        .groupBy(*scope, "member")
        .agg(
            F.sum("n").alias("n_companions"),
            (count("has_repeated") > 0).alias("has_repeated"),
        )
    )


def find_repeat_cooccurring_members(
    memberships_df: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Find the members that share at least two groups with another, i.e. lie on a 4-cycle of the bipartite graph.

    Each cycle is searched from its highest-degree vertex (Chiba and Nishizeki, 1985). A few huge groups are thus
    paired through their members, and a few high-degree members through their groups, so the cost per membership is
    only the smaller of its group's size and its member's number of groups.
    """
    sized_df = _with_group_size(memberships_df.select(*scope, "group", "member"), scope)
    degrees_df = memberships_df.groupBy(*scope, "member").agg(
        count("*").alias("member_size")
    )
    edges_df = materialize(
        left_join(sized_df, degrees_df, [*scope, "member"]).where(
            "least(group_size, member_size) > 1"
        )
    )
    endpoint_cols = [*scope, "start", "other"]
    via_group_df = _cycle_paths(edges_df, scope, "member", "group")
    via_member_df = _cycle_paths(edges_df, scope, "group", "member")
    member_pairs_df, group_pairs_df = (
        df.groupBy(*endpoint_cols).count().where("count > 1")
        for df in (via_group_df, via_member_df)
    )
    endpoints_df = member_pairs_df.selectExpr(
        *scope, "explode(array(start, other)) AS member"
    )
    return endpoints_df.unionByName(
        semi_join(via_member_df, group_pairs_df, endpoint_cols).select(*scope, "member")
    ).distinct()


class Links(NamedTuple):
    """The pairs of members that share enough groups, in a form that avoids quadratic growth for large groups.

    ``per_member`` has each linked ``member`` with its ``n_links``. ``spanning_edges`` is a small set of edges from
    ``source`` to ``target`` with the same connected components as the full set of links.
    """

    per_member: DataFrame
    spanning_edges: DataFrame

    @classmethod
    def among(
        cls,
        memberships_df: DataFrame,
        scope: Sequence[str],
        overlap_divisor: int | None = None,
        block_size: int = BLOCK_SIZE,
    ) -> "Links":
        """Link members that share at least two groups and, if set, at least 1/``overlap_divisor`` of each one's groups.

        Bitmaps find the pairs that qualify through large groups alone. Every other linked pair shares a small group.
        """
        index = _CooccurrenceIndex(memberships_df, scope, overlap_divisor, block_size)
        remaining_pairs_df = index.repeated_pairs().where(
            "n_large < needs AND needs <= n_large + n_small"
        )
        edges_df = materialize(
            remaining_pairs_df.selectExpr(*scope, "x AS source", "y AS target")
        )
        counts_df = edges_df.selectExpr(
            *scope, "explode(array(source, target)) AS member", "1L AS n"
        )
        if index.has_large:
            large_counts_df, large_edges_df = LargeGroupBitmaps(
                index.in_large, scope
            ).links()
            counts_df = counts_df.unionByName(large_counts_df)
            edges_df = edges_df.unionByName(large_edges_df)
        return cls(
            counts_df.groupBy(*scope, "member").agg(F.sum("n").alias("n_links")),
            edges_df,
        )


class _CooccurrenceIndex:
    """Materialized ``memberships`` with an ``is_large`` flag and the member statistics ``LargeGroupBitmaps`` needs.

    A group is large if it has more than ``block_size`` members.
    """

    def __init__(
        self,
        memberships_df: DataFrame,
        scope: Sequence[str],
        overlap_divisor: int | None,
        block_size: int,
    ):
        sized_df = _with_group_size(memberships_df, scope).withColumn(
            "is_large", col("group_size") > block_size
        )
        n_groups = count("*")
        is_large = col("is_large")
        largest_group = F.max(struct("group_size", "group"))
        member_stats_df = sized_df.groupBy(*scope, "member").agg(
            n_groups.alias("n_groups"),
            (
                greatest(lit(2), ceil(n_groups / overlap_divisor))
                if overlap_divisor
                else lit(2)
            ).alias("needs"),
            count_if(is_large).alias("n_large"),
            bit_xor(when(is_large, xxhash64("group")).otherwise(0)).alias("class"),
            largest_group["group"].alias("largest"),
            largest_group["group_size"].alias("largest_size"),
        )
        observation = Observation()
        self.scope = scope
        self.memberships = materialize(
            left_join(sized_df, member_stats_df, [*scope, "member"]).observe(
                observation, count_if(is_large)
            )
        )
        self.has_large = any(observation.get.values())
        self.in_large = self.memberships.where(is_large)

    def repeated_pairs(self) -> DataFrame:
        """Return the pairs ``x``, ``y`` whose shared groups satisfy ``n_small >= 1`` and ``n_small + n_large >= 2``.

        ``needs`` is the higher of the two members' thresholds. Pairs where either has too few groups to reach it are dropped.
        """
        scope = self.scope
        member_struct = struct("n_large", "class", "member", "needs", "n_groups")
        small_groups_df = spread(
            self.memberships.where("NOT is_large AND n_groups > 1"), [*scope, "group"]
        )
        cooccurrences_df = (
            small_groups_df.groupBy(*scope, "group")
            .agg(collect_list(member_struct).alias("members"))
            .withColumn("one", explode("members"))
            .withColumn("other", explode("members"))
            .where(
                "one < other AND one.needs <= other.n_groups AND other.needs <= one.n_groups"
            )
            .selectExpr(
                *scope,
                *(
                    "one.member AS x",
                    "other.member AS y",
                    "one.class AS x_class",
                    "other.class AS y_class",
                ),
                "greatest(one.needs, other.needs) AS needs",
            )
        )
        pairs_df = cooccurrences_df.groupBy(*cooccurrences_df.columns).agg(
            count("*").alias("n_small")
        )
        if not self.has_large:
            return pairs_df.where("n_small > 1").withColumn("n_large", lit(0))
        # The class of ``x`` has no more large groups than that of ``y``, so use its groups as the candidates.
        pairs_df = materialize(pairs_df)
        class_cols = [*scope, "x_class", "y_class"]
        class_groups_df = self.in_large.select(*scope, "class", "group").distinct()
        candidates_df = match(
            pairs_df.select(*class_cols).distinct(),
            class_groups_df.toDF(*scope, "x_class", "group"),
            [*scope, "x_class"],
        )
        shared_df = semi_join(
            candidates_df,
            class_groups_df.toDF(*scope, "y_class", "group"),
            [*scope, "y_class", "group"],
        )
        counts_df = left_join(
            pairs_df,
            shared_df.groupBy(*class_cols).agg(count("*").alias("n_large")),
            class_cols,
        )
        return counts_df.fillna(0, ["n_large"]).where("n_small + n_large > 1")


def count_shared_groups(
    memberships_df: DataFrame, scope: Sequence[str], block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each pair ``x`` < ``y`` that shares a group, with the number of shared groups in ``n_shared``.

    The output is quadratic in group size, so prefer the functions above where they are sufficient.
    Groups are split into blocks of about ``block_size`` members and each pair of blocks is processed
    independently, so a large group is distributed across the cluster and no array exceeds one block.
    """
    n_blocks = ceil(col("group_size") / block_size)
    blocks_df = (
        _with_group_size(memberships_df, scope)
        .where("group_size > 1")
        .groupBy(
            *scope,
            "group",
            n_blocks.alias("n_blocks"),
            pmod(xxhash64("member"), n_blocks).alias("block"),
        )
        .agg(collect_list("member").alias("members"))
    )
    block_pair_key = [*scope, "group", "low", "high"]
    replicated_df = blocks_df.withColumn(
        "other", explode(sequence(lit(0), col("n_blocks") - 1))
    )
    block_pairs_df = (
        spread(
            replicated_df.withColumns(
                {"low": least("block", "other"), "high": greatest("block", "other")}
            ),
            block_pair_key,
        )
        .groupBy(*block_pair_key)
        .agg(
            first(
                when(col("block") == col("low"), col("members")), ignorenulls=True
            ).alias("lows"),
            first(
                when(col("block") == col("high"), col("members")), ignorenulls=True
            ).alias("highs"),
        )
    )
    return (
        block_pairs_df.withColumn("one", explode("lows"))
        .withColumn("another", explode("highs"))
        .where((col("low") < col("high")) | (col("one") < col("another")))
        .groupBy(
            *scope,
            least("one", "another").alias("x"),
            greatest("one", "another").alias("y"),
        )
        .agg(count("*").alias("n_shared"))
    )


def _with_group_size(memberships_df: DataFrame, scope: Sequence[str]) -> DataFrame:
    sizes_df = memberships_df.groupBy(*scope, "group").agg(
        count("*").alias("group_size")
    )
    return left_join(memberships_df, sizes_df, [*scope, "group"])


def _cycle_paths(
    edges_df: DataFrame, scope: Sequence[str], end_col: str, middle_col: str
) -> DataFrame:
    """Return the two-hop paths between ``end_col`` vertices ``start`` and ``other`` where ``start`` ranks highest.

    Vertices are ranked by degree. The neighbors of a high-degree middle vertex are joined in blocks, across tasks.
    """
    join_key = [*scope, middle_col, "block"]
    n_blocks = ceil(col(f"{middle_col}_size") / BLOCK_SIZE)
    rank = struct(col(f"{end_col}_size").alias("size"), col(end_col).alias("id"))
    starts_df = edges_df.where(
        col(f"{end_col}_size") >= col(f"{middle_col}_size")
    ).select(
        *scope,
        middle_col,
        explode(sequence(lit(0), n_blocks - 1)).alias("block"),
        rank.alias("start"),
    )
    others_df = edges_df.select(
        *scope,
        middle_col,
        pmod(xxhash64(end_col), n_blocks).alias("block"),
        rank.alias("other"),
    )
    paths_df = (
        spread(starts_df, join_key)
        .join(spread(others_df, join_key), join_key)
        .where("other < start")
    )
    return paths_df.selectExpr(
        *scope, middle_col, "start.id AS start", "other.id AS other"
    )
