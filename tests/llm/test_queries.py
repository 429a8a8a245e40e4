import random
import zlib

import duckdb
import pytest
from pyspark.sql.functions import lit

from grantmill.llm import queries
from grantmill.llm.corpus import read_table
from grantmill.plain_sql import plain_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_ids,
    random_text,
    encode_utf8,
)
from tests.support import assert_tables_equal, to_sorted_tuples

TABLES = ("documents", "pages", "benchmark", "embeddings")
QUERIES = [
    queries.repeated_sentences,
    queries.document_shards,
    queries.exact_copies,
    queries.language_model_scores,
    queries.token_digests,
    queries.archived_pages,
    queries.repeated_bytes,
    queries.benchmark_overlap,
    queries.near_copies,
    queries.document_languages,
    queries.document_licences,
    queries.embedding_clusters,
    queries.embedding_codes,
]
EDGE_CASE_ROWS = [
    *with_ids([*EDGE_CASE_TEXTS, random_text(random.Random(1), 200_000)]),
    (0, EDGE_CASE_TEXTS[0]),
]


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    colliding_columns = "text_hash size shard slot source target leader place held_out block score n_bytes removed kept".split()
    docs_df = documents(spark, EDGE_CASE_ROWS).withColumns(
        dict.fromkeys(colliding_columns, lit("x"))
    )
    docs_df.write.parquet(str(folder / "documents.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def empty_tables(spark, data_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        read_table(spark, str(data_dir / "sf0.001"), table).limit(0).write.parquet(
            str(folder / f"{table}.parquet")
        )
    return str(folder)


@pytest.mark.parametrize(
    "query", [queries.exact_copies, queries.benchmark_overlap, queries.near_copies]
)
def test_matches_reference_sql(spark, data_dir, query):
    folder = data_dir / "sf0.001"
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(str(folder / f"{table}.parquet")).create_view(table)
        expected = connection.sql(plain_sql(query.__name__)).to_arrow_table()
    assert_tables_equal(query(spark, str(folder)).toArrow(), expected)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []


def test_document_shards_returns_metadata_for_every_document(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    texts = to_sorted_tuples(
        read_table(spark, folder, "documents").selectExpr("doc_id", "binary(text)")
    )
    actual = to_sorted_tuples(
        queries.document_shards(spark, folder),
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "grown_shard",
    )
    assert actual == [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    ]


@pytest.mark.parametrize("query", [queries.repeated_sentences, queries.repeated_bytes])
def test_dedup_queries_ignore_colliding_input_columns(spark, odd_folder, query):
    assert to_sorted_tuples(query(spark, odd_folder), "doc_id", "n_bytes") == sorted(
        (doc_id, len(encode_utf8(text))) for doc_id, text in EDGE_CASE_ROWS
    )


def test_document_shards_handles_null_and_long_texts_and_assigns_duplicate_rows_one_slot(
    spark, odd_folder
):
    actual = to_sorted_tuples(
        queries.document_shards(spark, odd_folder),
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        "slot",
    )
    assert [row[:3] for row in actual] == sorted(
        (doc_id, len(encode_utf8(text)) + 1, zlib.crc32(encode_utf8(text)))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert len({row[3:] for row in actual}) == len(set(EDGE_CASE_ROWS))


def test_language_model_scores_ignore_colliding_input_columns(spark, odd_folder):
    actual = to_sorted_tuples(
        queries.language_model_scores(spark, odd_folder),
        "doc_id",
        "n_tokens",
        "held_out",
    )
    assert actual == sorted(
        (
            doc_id,
            len(encode_utf8(text).split()) + 1,
            zlib.crc32(b"%d" % doc_id) % 7 == 2,
        )
        for doc_id, text in EDGE_CASE_ROWS
    )
