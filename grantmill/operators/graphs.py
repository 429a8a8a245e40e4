"""Graph searches as repeated joins. Each step is stored, so lineage stays short and survives lost executors.

*Edges* are rows of the ``scope`` columns, ``source`` and ``target``; every scope is a graph of its own.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, greatest, least

from grantmill.operators.joins import left_join, anti_join, match, union_by_name
from grantmill.sources.scratch import (
    materialize,
    materialize_with_count,
    passing_scratch,
    release,
)

STEPS_BETWEEN_PRUNING = 6
DOUBLINGS_PER_PRUNING = 2

# One doubling may add this many paths for each edge of the graph.
PATHS_PER_EDGE = 16


def connected_components(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Each ``node`` that is linked to another, with a ``component`` label: one of the component's nodes.

    Randomised contraction (Bögeholz, Brand and Todor, 2020): each node takes the name of the neighbour
    with the least hash, and the graph is rewritten under the new names. It shrinks by a constant factor
    in expectation, so even a chain takes only logarithmically many steps.
    """
    with passing_scratch() as keep:
        renamings = []
        remaining, n_edges = materialize_with_count(_to_undirected(edges, scope))
        while n_edges:
            names = materialize(
                _min_neighbour_labels(remaining, scope, seed=len(renamings))
            )
            renamings.append(names)
            renamed = _relabel_nodes(
                _relabel_nodes(remaining, names, scope, "source"),
                names,
                scope,
                "target",
            )
            contracted, n_edges = materialize_with_count(_to_undirected(renamed, scope))
            release(remaining)
            remaining = contracted
        labels = (
            renamings.pop()
            if renamings
            else remaining.toDF(*scope, "node", "component")
        )
        for earlier in reversed(renamings):
            labels = _relabel_nodes(earlier, labels, scope, "component")
        return keep(materialize(labels.select(*scope, "node", "component")))


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Breadth-first search along the edges from all ``sources`` (column ``node``) at once.

    Returns each reachable ``node`` with ``n_hops`` and ``origin``, the smallest source at that distance.

    Each step follows all shortest paths of up to ``stride`` edges from the frontier. Every few steps the paths
    to settled nodes are dropped, and the stride, which starts at one, is doubled where the graph is sparse
    enough. So a long chain does not cost a job per link.
    """
    with passing_scratch() as keep:
        paths, n_edges = materialize_with_count(
            edges.selectExpr(*scope, "source", "target", "1 AS length").distinct()
        )
        frontier = materialize(
            sources.selectExpr(
                *scope, "node", "0 AS n_hops", "node AS origin"
            ).distinct()
        )
        settled, recent = [], [frontier]
        depth, stride = 0, 1
        while True:
            found, n_found = materialize_with_count(
                _advance(frontier, paths, recent, scope)
            )
            if not n_found:
                return keep(materialize(union_by_name(settled + recent)))
            depth += stride
            recent.append(found)
            if len(recent) > STEPS_BETWEEN_PRUNING:
                # Once no path leads to the nodes found so far, later steps need not be compared with them.
                found = materialize(union_by_name(recent))
                visited = found.withColumnRenamed("node", "target")
                onward = materialize(anti_join(paths, visited, [*scope, "target"]))
                release(paths, *recent)
                settled, recent = [*settled, found], []
                paths, stride = _extend_paths(
                    onward, stride, scope, budget=PATHS_PER_EDGE * n_edges
                )
            frontier = found.where(col("n_hops") == depth)


def _advance(
    frontier: DataFrame,
    paths: DataFrame,
    visited: Sequence[DataFrame],
    scope: Sequence[str],
) -> DataFrame:
    reached = (
        match(paths, frontier.withColumnRenamed("node", "source"), [*scope, "source"])
        .groupBy(*scope, col("target").alias("node"))
        .agg(expr("min(struct(n_hops + length AS n_hops, origin)) AS nearest"))
        .select(*scope, "node", "nearest.*")
    )
    return (
        anti_join(reached, union_by_name(visited), [*scope, "node"])
        if visited
        else reached
    )


def _extend_paths(
    paths: DataFrame, stride: int, scope: Sequence[str], budget: int
) -> tuple[DataFrame, int]:
    """Extend the full-length paths by a second path, a few times over, while that makes at most ``budget`` rows."""
    via = [*scope, "via"]
    for _ in range(DOUBLINGS_PER_PRUNING):
        first = paths.where(col("length") == stride).selectExpr(
            *scope, "source", "target AS via"
        )
        second = paths.selectExpr(
            *scope, "source AS via", "target", f"length + {stride} AS length"
        )
        fan = match(
            first.groupBy(*via).count().toDF(*via, "n_in"),
            second.groupBy(*via).count(),
            via,
        )
        n_longer = fan.agg(F.sum(col("n_in").cast("double") * col("count"))).first()[0]
        if not n_longer or n_longer > budget:
            break
        both = paths.unionByName(match(first, second, via).drop("via"))
        shortest = materialize(
            both.groupBy(*scope, "source", "target").agg(
                F.min("length").alias("length")
            )
        )
        release(paths)
        paths, stride = shortest, 2 * stride
    return paths, stride


def _to_undirected(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    ends = least("source", "target").alias("source"), greatest(
        "source", "target"
    ).alias("target")
    return edges.where(col("source") != col("target")).select(*scope, *ends).distinct()


def _min_neighbour_labels(
    edges: DataFrame, scope: Sequence[str], seed: int
) -> DataFrame:
    # As text the seed stays out of the generated code, which all steps can then share.
    drawn = [
        expr(f"struct(xxhash64('{seed}', {end}) AS lot, {end} AS id)")
        for end in ("source", "target")
    ]
    ends = edges.select(
        *scope,
        least(*drawn).alias("winner"),
        explode(array("source", "target")).alias("node"),
    )
    return ends.groupBy(*scope, "node").agg(F.min("winner")["id"].alias("component"))


def _relabel_nodes(
    rows: DataFrame, names: DataFrame, scope: Sequence[str], column: str
) -> DataFrame:
    lookup = names.select(
        *scope, col("node").alias(column), col("component").alias("new_name")
    )
    return (
        left_join(rows, lookup, [*scope, column])
        .withColumn(column, coalesce("new_name", column))
        .drop("new_name")
    )
