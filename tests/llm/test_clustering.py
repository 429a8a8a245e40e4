import hashlib
import random
from collections import Counter

import pytest

from grantmill.llm.clustering import cluster_vectors
from grantmill.llm.corpus import read_table
from grantmill.llm.queries import embedding_clusters
from tests.llm.support import (
    embeddings,
    reference_kmeans,
    nearest,
    random_embeddings,
    quantize_vectors,
)
from tests.support import to_sorted_tuples


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def brute_force_clusters(
    rows: list[tuple], dimensions: int, n_clusters: int
) -> list[tuple]:
    valid_rows = [
        (vec_id, vector)
        for vec_id, vector, _ in quantize_vectors(rows, 64)
        if len(vector) == dimensions
    ]
    initial_centroids = [
        vector
        for _, vector in sorted(
            (sha256(f"1:{vec_id}"), vector) for vec_id, vector in valid_rows
        )[:n_clusters]
    ]
    centroids = reference_kmeans(
        [vector for _, vector in valid_rows], initial_centroids, 3
    )
    assignments = [
        (vec_id, *nearest(vector, centroids)) for vec_id, vector in valid_rows
    ]
    inertia = Counter()
    for _, distance, cluster in assignments:
        inertia[cluster] += distance
    return sorted(
        (i, cluster, centroids[cluster], d, inertia[cluster], inertia.total())
        for i, d, cluster in assignments
    )


@pytest.mark.parametrize(
    "n_rows, dimensions, n_clusters", [(150, 6, 7), (90, 1, 16), (4, 3, 16)]
)
def test_clusters_match_reference_kmeans(spark, n_rows, dimensions, n_clusters):
    rows = random_embeddings(random.Random(n_rows), n_rows, dimensions)
    rows += [
        (900, [], 1),
        (901, [0.5] * (dimensions + 1), 1),
        (902, [-1e-9] * dimensions, 1),
    ]
    clustered = cluster_vectors(embeddings(spark, rows), dimensions, n_clusters)
    assert to_sorted_tuples(clustered) == brute_force_clusters(
        rows, dimensions, n_clusters
    )


def test_embedding_clusters_returns_assignments_with_centroid_hashes(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    assignments = brute_force_clusters(
        to_sorted_tuples(read_table(spark, folder, "embeddings")), 64, 16
    )
    expected = [
        (i, cluster, *metrics, sha256(",".join(map(str, centroid))))
        for i, cluster, centroid, *metrics in assignments
    ]
    assert to_sorted_tuples(embedding_clusters(spark, folder)) == expected


def test_large_components_are_exact_and_out_of_range_components_raise(spark):
    rows = [(vec_id, [1e7 * vec_id / 3 + 1 / 64, -1e7], None) for vec_id in range(4)]
    assert to_sorted_tuples(
        cluster_vectors(embeddings(spark, rows), 2, 2)
    ) == brute_force_clusters(rows, 2, 2)
    with pytest.raises(Exception, match="vector 7 has the component 1.0E30"):
        cluster_vectors(embeddings(spark, [*rows, (7, [0.0, -1e30], None)]), 2, 2)


def test_returns_no_rows_without_valid_vectors(spark):
    assert (
        to_sorted_tuples(
            cluster_vectors(embeddings(spark, [(1, None, None), (2, [1.0], None)]), 2)
        )
        == []
    )
