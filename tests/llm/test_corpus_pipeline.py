import random

import pytest
from pyspark.sql.functions import expr, lit

import corpus_pipeline
from grantmill.llm.corpus import read_table
from grantmill.sources.scratch import get_shared_folder
from tests.support import create_df, to_sorted_tuples

CONFLICTING_COLUMNS = (
    "text_hash",
    "row",
    "verdict",
    "hits",
    "kept",
    "contaminated",
    "size",
    "set",
    "content",
    "n_tokens",
    "a.b",
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus with rows for each stage to filter out, and return its directory."""
    rng = random.Random(1)

    def generate_text(n_words: int) -> str:
        return " ".join(
            "".join(rng.choices(["ka", "lo", "mi", "tu", "ren", "sa"], k=3))
            for _ in range(n_words)
        )

    clean_texts = [generate_text(120) for _ in range(8)]
    benchmark_text = generate_text(20)
    rows = [
        (doc_id, text, "xx" if doc_id else None)
        for doc_id, text in enumerate([*clean_texts, generate_text(100_000)])
    ]
    rows += [
        (10, None, "xx"),
        (11, "", "xx"),
        (12, "1234 ...", "xx"),
        (13, "漢字のテキスト", None),
        (None, generate_text(9), "xx"),
    ]
    rows += [(20, clean_texts[1].replace(" ", "\n"), "xx"), rows[2]]
    rows += [
        (30, f"{clean_texts[3]} {generate_text(3)}", "xx"),
        (40, f"{generate_text(50)} {benchmark_text.upper()}", "xx"),
    ]
    path = tmp_path_factory.mktemp("corpus")
    docs = create_df(spark, "doc_id long, text string, lang string", rows)
    docs.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    ).write.parquet(str(path / "documents.parquet"))
    create_df(spark, "item_id long, text string", [(1, benchmark_text)]).write.parquet(
        str(path / "benchmark.parquet")
    )
    return str(path)


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, folder, tmp_path):
    docs = read_table(spark, folder, "documents")
    input_rows = set(to_sorted_tuples(docs))
    schema = docs.schema
    extra_ids_by_stage = {
        "language_id": [2, 20, 30, 40],
        "exact_dedup": [30, 40],
        "near_dedup": [40],
        "decontamination": [],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        rows = to_sorted_tuples(docs)
        assert [row[0] for row in rows] == sorted(
            [*range(9), *extra_ids_by_stage[name]]
        )
        assert docs.schema == schema and set(rows) <= input_rows


def test_run_tokenizes_clean_documents_and_removes_intermediate_files(spark, folder):
    n_entries_before = len(get_shared_folder(spark).children())
    rows = to_sorted_tuples(
        corpus_pipeline.run(spark, folder), "doc_id", "n_tokens", "packed_ids"
    )
    assert [doc_id for doc_id, _, _ in rows] == list(range(9))
    assert all(len(packed_ids) == 4 * n_tokens > 0 for _, n_tokens, packed_ids in rows)
    assert len(get_shared_folder(spark).children()) == n_entries_before + 1


@pytest.mark.parametrize(
    "name, kept",
    [
        ("exact_dedup", [10]),
        ("near_dedup", [10, 11]),
        ("decontamination", [10, 11]),
        ("bpe", [10, 11]),
    ],
)
def test_downstream_stages_handle_null_ids_and_null_or_empty_text(
    spark, folder, name, kept
):
    invalid_docs = read_table(spark, folder, "documents").where(
        "doc_id IS NULL OR doc_id IN (10, 11)"
    )
    assert to_sorted_tuples(
        dict(corpus_pipeline.STAGES)[name](spark, invalid_docs, folder), "doc_id"
    ) == [(doc_id,) for doc_id in kept]


@pytest.mark.parametrize(
    "name, kept", [("near_dedup", [2, 40]), ("decontamination", [2] * 4)]
)
def test_downstream_stages_handle_duplicate_rows(spark, folder, name, kept):
    docs = read_table(spark, folder, "documents").where("doc_id IN (2, 40)")
    assert to_sorted_tuples(
        dict(corpus_pipeline.STAGES)[name](spark, docs.union(docs), folder), "doc_id"
    ) == list(zip(kept))


def test_unlabelled_corpus_raises(spark, folder):
    unlabelled = read_table(spark, folder, "documents").where("lang IS NULL")
    with pytest.raises(ValueError, match="no text has a lang"):
        corpus_pipeline.keep_known_languages(spark, unlabelled, folder)


def test_all_stages_handle_empty_input(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(
                spark, read_table(spark, folder, "documents").limit(0), folder
            ).collect()
            == []
        )


def test_all_stages_handle_invalid_utf8(spark, folder):
    # Deliberately corrupted: the byte FF never occurs in UTF-8.
    docs = read_table(spark, folder, "documents").where("doc_id = 1")
    corrupted_docs = docs.withColumn(
        "text", expr("string(X'FF20') || text || string(X'C3')")
    )
    for _, stage in corpus_pipeline.STAGES:
        assert to_sorted_tuples(stage(spark, corrupted_docs, folder), "doc_id") == [
            (1,)
        ]
