"""Lloyd's k-means on integer vectors, implemented with built-in Spark expressions.

The centroids are inlined as literals in each iteration's plan, so an iteration is a single scan. Only one row of
partial sums per cluster and task is shuffled, regardless of cluster size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    concat,
    count,
    expr,
    lit,
    sha2,
    struct,
    try_sum,
    zip_with,
)

from grantmill.llm.corpus import store
from grantmill.llm.vectors import to_integer_vectors

Centroids = Sequence[Sequence[int]]


def cluster_vectors(
    embeddings: DataFrame,
    dimensions: int = 64,
    n_clusters: int = 16,
    *,
    n_rounds: int = 3,
    scale: int = 64,
    seed: int = 1,
) -> DataFrame:
    """Cluster the ``to_integer_vectors`` output with exactly ``dimensions`` components, dropping all other rows.

    Returns ``vec_id``, ``cluster``, its ``centroid``, the squared ``distance`` to it, and the sum of distances per
    cluster (``cluster_inertia``) and overall (``inertia``). The sums are null on 64-bit overflow.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in that order, with ties
    going to the smaller vector. Fewer vectors than ``n_clusters`` produce fewer clusters.
    Distance ties go to the lowest cluster id, and an empty cluster keeps its previous centroid.
    Duplicate rows are counted and returned once per occurrence.
    """
    if min(dimensions, n_clusters) < 1:
        raise ValueError("dimensions and n_clusters must be at least 1")
    vectors = to_integer_vectors(
        embeddings.where(F.size("embedding") == dimensions), scale
    )
    sampled = vectors.orderBy(
        sha2(concat(lit(f"{seed}:"), "vec_id"), 256), "vector"
    ).limit(n_clusters)
    centroids = [row.vector for row in sampled.collect()] or [[0] * dimensions]
    for _ in range(n_rounds):
        centroids = update_centroids(vectors, centroids)

    assigned = store(
        vectors.select("vec_id", nearest_centroid(centroids).alias("best")).select(
            "vec_id", "best.*"
        )
    )
    inertias = assigned.rollup("cluster").agg(try_sum("distance"))
    inertia_by_cluster = dict(inertias.collect())
    cluster = col("cluster")
    return assigned.select(
        "vec_id",
        "cluster",
        array(*map(_long_array_literal, centroids))[cluster].alias("centroid"),
        "distance",
        _long_array_literal([inertia_by_cluster.get(i) for i in range(len(centroids))])[
            cluster
        ].alias("cluster_inertia"),
        lit(inertia_by_cluster.get(None)).cast("long").alias("inertia"),
    )


def nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the squared ``distance`` from ``vector`` to the nearest centroid and its ``cluster`` id."""

    def build_candidate(cluster_id: int) -> Column:
        differences = zip_with(
            "vector", _long_array_literal(centroids[cluster_id]), lambda x, y: x - y
        )
        distance = aggregate(
            differences, lit(0).cast("long"), lambda acc, diff: acc + diff * diff
        )
        return struct(distance.alias("distance"), lit(cluster_id).alias("cluster"))

    return array_min(array(*map(build_candidate, range(len(centroids)))))


def update_centroids(vectors: DataFrame, centroids: Centroids) -> Centroids:
    """Run one iteration, replacing each centroid with the mean of its assigned vectors, rounded down."""
    sums = (expr(f"sum(vector[{dim}])") for dim in range(len(centroids[0])))
    assigned = vectors.withColumn("cluster", nearest_centroid(centroids)["cluster"])
    totals = assigned.groupBy("cluster").agg(count("*"), *sums).collect()
    means = {
        cluster_id: [total // size for total in dim_sums]
        for cluster_id, size, *dim_sums in totals
    }
    return [
        means.get(cluster_id, centroid) for cluster_id, centroid in enumerate(centroids)
    ]


def _long_array_literal(numbers: Sequence[int | None]) -> Column:
    return expr(
        f"array({', '.join('bigint(NULL)' if number is None else f'{number}L' for number in numbers)})"
    )
