"""Helpers for building small test corpora. All texts here are synthetic."""

import math
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 34 !?",
    "Éé ΣΟΦΟΣ 漢字 🙂 a\u00a0b\x00c",
    "a" * 700,
    "ab " * 300,
]


def random_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    """Return ``n_words`` random words sampled from a vocabulary of ``vocab_size`` words."""
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def with_ids(texts: Iterable[str | None]) -> list[tuple]:
    return list(enumerate(texts))


def documents(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with ``n_partitions`` partitions."""
    return create_df(spark, "doc_id long, text string", rows).repartition(n_partitions)


def encode_utf8(text: str | None) -> bytes:
    return (text or "").encode()


def find_true_spans(flags: list[bool]) -> list[tuple[int, int]]:
    """Return the half-open ``(start, end)`` range of each maximal run of true flags."""
    boundaries = [
        i
        for i, (prev, curr) in enumerate(zip([False, *flags], [*flags, False]))
        if prev != curr
    ]
    return list(zip(boundaries[::2], boundaries[1::2]))


def random_embeddings(rng: random.Random, n_rows: int, dimensions: int) -> list[tuple]:
    """Generate ``(vec_id, embedding, label)`` rows. A third share one vector, and some are duplicated or invalid."""
    vectors = [[rng.gauss(0, 0.3) for _ in range(dimensions)] for _ in range(n_rows)]
    rows = [
        (i - 5, vectors[i if i % 3 else 0], rng.choice([1, 2, None]))
        for i in range(n_rows)
    ]
    invalid_vectors = [
        [bad_value, *vectors[1][1:]]
        for bad_value in (None, math.nan, math.inf, -math.inf)
    ]
    invalid_rows = [
        (-100 - i, vector, 1) for i, vector in enumerate([None, *invalid_vectors])
    ]
    return [
        *rows,
        *rows[-3:],
        (rows[1][0], vectors[2], 1),
        (None, vectors[1], 1),
        *invalid_rows,
    ]


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition embeddings DataFrame with extra columns that collide with operator column names."""
    conflicting_columns = dict.fromkeys(
        ["vector", "cluster", "distance", "code", "error", "count", "others"], lit("x")
    )
    return (
        create_df(spark, "vec_id long, embedding array<double>, label int", rows)
        .withColumns(conflicting_columns)
        .repartition(3)
    )


def quantize_vectors(rows: Iterable[tuple], scale: int) -> list[tuple]:
    """Return the valid rows with their vector components scaled and rounded down."""
    return [
        (vec_id, [math.floor(scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]


def nearest(point: list[int], centroids: list[list[int]]) -> tuple[int, int]:
    """Return the squared distance to the nearest centroid and that centroid's index."""
    return min(
        (sum((a - b) ** 2 for a, b in zip(point, centroid)), i)
        for i, centroid in enumerate(centroids)
    )


def reference_kmeans(
    points: list[list[int]], centroids: list[list[int]], n_iterations: int
) -> list[list[int]]:
    """Return the centroids after ``n_iterations`` of pure-Python k-means."""
    for _ in range(n_iterations):
        clusters = [[] for _ in centroids]
        for point in points:
            clusters[nearest(point, centroids)[1]].append(point)
        centroids = [
            [sum(values) // len(members) for values in zip(*members)] or previous
            for members, previous in zip(clusters, centroids)
        ]
    return centroids
