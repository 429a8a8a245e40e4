import hashlib
import random
from collections import Counter
from itertools import batched, chain

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from grantmill.llm import vector_codes
from grantmill.llm.corpus import read_table
from grantmill.llm.queries import embedding_codes
from grantmill.llm.vector_codes import decode_vectors, encode_vectors, learn_codebooks
from tests.llm.support import (
    embeddings,
    reference_kmeans,
    nearest,
    random_embeddings,
    quantize_vectors,
)
from tests.support import to_sorted_tuples


def split_into_subvectors(
    quantized_rows: list[tuple], n_parts: int
) -> list[list[list[int]]]:
    split_vectors = (
        batched(vector, len(vector) // n_parts)
        for _, vector in sorted(row[:2] for row in quantized_rows)
    )
    return [list(map(list, subvectors)) for subvectors in zip(*split_vectors)]


def reference_codebooks(
    quantized_rows: list[tuple], n_parts: int, n_entries: int, n_rounds: int
) -> list:
    return [
        reference_kmeans(subvectors, subvectors[:n_entries], n_rounds)
        for subvectors in split_into_subvectors(quantized_rows, n_parts)
    ]


def reference_encode(vector: list[int], codebooks: list) -> tuple[bytes, int]:
    assignments = [
        nearest(subvector, centroids)
        for subvector, centroids in zip(
            batched(vector, len(vector) // len(codebooks)), codebooks
        )
    ]
    return bytes(centroid_id for _, centroid_id in assignments), sum(
        distance for distance, _ in assignments
    )


@pytest.mark.parametrize(
    "n_rows, n_parts, n_entries, n_rounds",
    [(200, 3, 5, 3), (4, 2, 16, 2), (20, 6, 3, 0)],
)
def test_codes_match_reference_kmeans(
    spark, small_batches, n_rows, n_parts, n_entries, n_rounds
):
    rows = random_embeddings(random.Random(n_rows), n_rows, 6)
    embeddings_df = embeddings(
        spark, [*rows, (900, [], 1), (901, [0.5] * 7, 1), (902, [0.5] * 12, 1)]
    )
    codebooks = learn_codebooks(
        embeddings_df, n_parts, n_entries, n_rounds=n_rounds, salt_bytes=1000
    )
    quantized_rows = quantize_vectors(rows, 4096)
    expected_codebooks = reference_codebooks(
        quantized_rows, n_parts, n_entries, n_rounds
    )
    assert codebooks.entries.tolist() == expected_codebooks

    expected_codes = sorted(
        (vec_id, *reference_encode(vector, expected_codebooks))
        for vec_id, vector, _ in quantized_rows
    )
    expected_rows = [
        (
            *row,
            [
                x
                for centroids, centroid_id in zip(expected_codebooks, row[1])
                for x in centroids[centroid_id]
            ],
        )
        for row in expected_codes
    ]
    encoded_df = encode_vectors(embeddings_df, codebooks).withColumn(
        "decoded", decode_vectors(col("code"), codebooks)
    )
    assert to_sorted_tuples(encoded_df) == expected_rows + [
        (vec_id, None, None, None) for vec_id in (900, 901, 902)
    ]


def test_embedding_codes_encodes_every_row_and_sums_errors_by_label(
    spark, data_dir, tmp_path
):
    embeddings_df = read_table(
        spark, str(data_dir / "sf0.001"), "embeddings"
    ).withColumn("label", expr("nullif(label, 3)"))
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    quantized_rows = quantize_vectors(to_sorted_tuples(embeddings_df), 4096)
    codebooks = reference_codebooks(quantized_rows, 8, 16, 6)
    error_by_label = Counter()
    encoded_rows = [
        (vec_id, *reference_encode(vector, codebooks), label)
        for vec_id, vector, label in quantized_rows
    ]
    for *_, error, label in encoded_rows:
        error_by_label[label] += error
    digest = hashlib.sha256(
        ",".join(map(str, chain(*chain(*codebooks)))).encode()
    ).hexdigest()
    expected = [
        (vec_id, code.hex(), error, error_by_label[label], digest)
        for vec_id, code, error, label in encoded_rows
    ]
    assert to_sorted_tuples(embedding_codes(spark, str(tmp_path))) == expected


def test_only_reassigned_subvectors_are_shuffled_and_no_key_is_skewed(
    spark, small_batches, monkeypatch, capsys
):
    rows = random_embeddings(random.Random(1), 600, 2)
    shuffled_counts = []
    max_group_sizes = []
    original_reassign = vector_codes.reassign

    def spy_reassign(assignments_df, centroids):
        counts_df = assignments_df.withColumn("n", expr("length(parts) div 8"))
        shuffled_counts.append(
            counts_df.where("state = 'arrived'").agg(F.sum("n")).first()[0]
        )
        max_group_sizes.append(
            counts_df.groupBy(*vector_codes.OWNER_KEY)
            .agg(F.sum("n").alias("n"))
            .agg(F.max("n"))
            .first()[0]
        )
        original_reassign(assignments_df, centroids).explain()
        return original_reassign(assignments_df, centroids)

    monkeypatch.setattr(vector_codes, "reassign", spy_reassign)
    learn_codebooks(embeddings(spark, rows), 1, 4, n_rounds=3, salt_bytes=300)
    (points,) = split_into_subvectors(quantize_vectors(rows, 4096), 1)
    centroids_by_round = (
        reference_kmeans(points, points[:4], n_rounds) for n_rounds in (0, 1)
    )
    before, after = (
        [nearest(point, centroids)[1] for point in points]
        for centroids in centroids_by_round
    )
    assert shuffled_counts == [
        len(points),
        sum(old != new for old, new in zip(before, after)),
    ]
    assert max(max_group_sizes) < len(points) / 8
    assert "Exchange" not in capsys.readouterr().out


def test_unsplittable_vectors_get_null_codes(spark):
    embeddings_df = embeddings(
        spark, [(1, [1.0], None), (2, [], None), (3, None, None)]
    )
    assert to_sorted_tuples(
        encode_vectors(embeddings_df, learn_codebooks(embeddings_df))
    ) == [(1, None, None), (2, None, None)]
