"""Streaming jobs must match a full batch computation, regardless of row arrival order or restarts."""

import random
import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from grantmill.plain_sql import plain_sql
from grantmill.sources.extracts import Extracts
from grantmill.sources.locations import Location
from grantmill.sources.versions import Versions
from grantmill.streaming.alerts import stream_line_alerts
from grantmill.streaming.current_lines import (
    CurrentLines,
    merge_invoice_delivery,
    stream_current_lines,
    stream_supplier_totals,
)
from grantmill.streaming.project_log import ProjectLog
from grantmill.streaming.requests import (
    stream_request_activity,
    stream_request_dates,
    stream_reviews_with_requests,
)
from grantmill.vocabulary import LINE_KEY
from tests.support import (
    assert_tables_equal,
    create_df,
    run_sql,
    to_sorted_tuples,
    write_extracts,
    write_rows,
)

SOURCE_TABLES = ("request_events", "invoice_lines")
STREAMS = [
    stream_request_dates,
    stream_request_activity,
    stream_reviews_with_requests,
    stream_current_lines,
    stream_supplier_totals,
    stream_line_alerts,
]


def split_into_overlapping_batches(source_dir: str, table: str) -> list[list[dict]]:
    """Shuffle the table's rows and split them into two overlapping batches."""
    rows = pq.read_table(Path(source_dir, f"{table}.parquet")).to_pylist()
    random.Random(5).shuffle(rows)
    midpoint = len(rows) // 2
    return [rows[: midpoint + 30], rows[midpoint:]]


@pytest.mark.parametrize("job", STREAMS)
def test_restart_after_mid_batch_failure_is_exactly_once(
    spark, awkward, tmp_path, monkeypatch, job
):
    source_dir = tmp_path / "source"
    shutil.copytree(
        awkward,
        source_dir,
        ignore=shutil.ignore_patterns(*(f"{table}.parquet" for table in SOURCE_TABLES)),
    )
    for table in SOURCE_TABLES:
        for batch_id, rows in enumerate(split_into_overlapping_batches(awkward, table)):
            write_rows(
                source_dir / f"{table}.parquet" / f"{batch_id}.parquet", table, rows
            )
    run_job = partial(
        job,
        spark,
        str(source_dir),
        output_dir=str(tmp_path / "output"),
        files_per_batch=1,
    )
    original_commit = Versions.commit

    def commit_and_fail(versions, version, **metadata):
        committed = original_commit(versions, version, **metadata)
        if metadata["batch"] == 1:
            raise OSError("made-up failure after the first write of the second batch")
        return committed

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(Versions, "commit", commit_and_fail)
        run_job()
    assert_tables_equal(run_job().toArrow(), run_sql(awkward, plain_sql(job.__name__)))


@pytest.mark.parametrize("job", [stream_request_dates, stream_supplier_totals])
def test_empty_source_returns_empty_table_and_later_files_are_processed(
    spark, awkward, tmp_path, job
):
    for table in SOURCE_TABLES:
        (tmp_path / f"{table}.parquet").mkdir()
    run_job = partial(job, spark, str(tmp_path), output_dir=str(tmp_path / "output"))
    expected = run_sql(awkward, plain_sql(job.__name__))
    assert_tables_equal(run_job().toArrow(), expected.slice(0, 0))
    for table in SOURCE_TABLES:
        shutil.copy(Path(awkward, f"{table}.parquet"), tmp_path / f"{table}.parquet")
    assert_tables_equal(run_job().toArrow(), expected)


def test_repeated_appends_rewrite_only_the_affected_bucket(spark, tmp_path):
    log = ProjectLog(Location(spark, str(tmp_path)))
    schema = "agency string, n_proj long"
    log.append(create_df(spark, schema, [("a", 1), ("a", 5000)]))
    for project_id in range(2, 22):
        log.append(create_df(spark, schema, [("a", project_id)]))
    assert len(list(tmp_path.glob("*/bucket_no=1"))) == 1
    reopened_log = ProjectLog(Location(spark, str(tmp_path)))
    assert len(reopened_log.changes().inputFiles()) == 1 + 1 + 4
    assert to_sorted_tuples(reopened_log.read(), "n_proj") == [
        (project_id,) for project_id in [*range(1, 22), 5000]
    ]


def test_incremental_merges_match_full_recomputation(spark, awkward, tmp_path):
    for batch_id, rows in enumerate(
        split_into_overlapping_batches(awkward, "invoice_lines")
    ):
        delivery_dir = write_extracts(tmp_path / str(batch_id), invoice_lines=rows)
        totals_df = merge_invoice_delivery(
            spark, delivery_dir, str(tmp_path / "output")
        )
    assert_tables_equal(
        totals_df.toArrow(), run_sql(awkward, plain_sql("current_document_totals"))
    )


def test_merge_skips_duplicate_and_superseded_lines(spark, tmp_path):
    table = CurrentLines(Location(spark, str(tmp_path / "table")))
    table.log.compact_after = 1

    def merge_and_count_changes(*lines: tuple[str, int]) -> int:
        rows = [
            {"n_doc": document_number, "n_linha": line_number}
            for document_number, line_number in lines
        ]
        delivery_dir = write_extracts(
            tmp_path / str(table.log.last_batch()), invoice_lines=rows
        )
        table.merge(Extracts(spark, delivery_dir)["invoice_lines"])
        return table.log.last_changes().count()

    assert merge_and_count_changes(("1", 1), ("1", 2), ("1", 2)) == 2
    assert merge_and_count_changes(("2", 1)) == 1
    assert merge_and_count_changes(("2", 1), ("1", 3)) == 0
    assert merge_and_count_changes(("2", 4)) == 1
    assert to_sorted_tuples(table.read(), "n_doc", "n_linha") == [(2, 1), (2, 4)]
    assert table.log.changes().count() == 2


def test_project_lookup_prunes_unrelated_buckets(spark, tmp_path):
    log = ProjectLog(Location(spark, str(tmp_path)))
    schema = "agency string, n_proj long"
    log.append(
        create_df(
            spark, schema, [("a", 1), ("a", 2), ("b", 1), ("a", 10**6), ("a", -(10**6))]
        )
    )
    lookup_keys_df = create_df(spark, schema, [("a", 1), ("a", -(10**6))])
    assert to_sorted_tuples(log.changes(near=lookup_keys_df), "n_proj") == [
        (-(10**6),),
        (1,),
        (1,),
        (2,),
    ]
    assert to_sorted_tuples(
        log.for_projects_in(lookup_keys_df), "agency", "n_proj"
    ) == to_sorted_tuples(lookup_keys_df)


@pytest.mark.parametrize("job", [stream_current_lines, stream_supplier_totals])
def test_incremental_updates_handle_conflicts_ties_and_superseded_documents(
    spark, tmp_path, job
):
    rng = random.Random(7)
    values_by_column = {
        "agency": "ab",
        "n_proj": range(25),
        "familia": ["appi"] * 30 + ["facie"],
        "n_doc": ["1", "2", "2", "2", "02", "2_0", "2_0", "2_0", "2_1", None] * 4
        + ["10"],
        "n_linha": [None, 1, 2, 3, 4, 5000, 10**6],
        "doc_nif": ["1", "1", "1", "2", None],
        "tipo": ["FT"] * 5 + ["NC"],
        "desp_eleg": [1.5] * 5 + [None],
    }
    for batch_id in range(4):
        rows = [
            {column: rng.choice(values) for column, values in values_by_column.items()}
            for _ in range(150)
        ]
        write_rows(
            tmp_path / "invoice_lines.parquet" / f"{batch_id}.parquet",
            "invoice_lines",
            rows,
        )
    for table in (
        "applications",
        "application_details",
        "company_accounts",
        "request_lines",
    ):
        write_rows(tmp_path / f"{table}.parquet", table, [])
    actual_df = job(spark, str(tmp_path), files_per_batch=1)
    assert_tables_equal(
        actual_df.toArrow(), run_sql(str(tmp_path), plain_sql(job.__name__))
    )


def test_merging_one_new_line_into_large_table_skips_unrelated_files(spark, tmp_path):
    table = CurrentLines(Location(spark, str(tmp_path)))
    document_exprs = (
        "'a' AS agency",
        "1L AS n_proj",
        "'appi' AS familia",
        "'1' AS n_doc",
    )
    table.merge(spark.range(10**6).selectExpr(*document_exprs, "id AS n_linha"))
    table.merge(spark.range(0).selectExpr(*document_exprs, "id AS n_linha"))
    incoming_df = spark.range(10**6 - 1, 10**6 + 1).selectExpr(
        *document_exprs, "id AS n_linha"
    )
    pruned_df = table.log.changes(near=incoming_df)
    assert pruned_df.count() < 5000

    # Corrupt all other data files so that any attempt to read them fails.
    for path in set(tmp_path.glob("rows/**/*.parquet")) - set(
        map(Path.from_uri, pruned_df.inputFiles())
    ):
        path.write_bytes(b"made-up damage")
    table.merge(incoming_df)
    assert to_sorted_tuples(table.touched_rows(), *LINE_KEY, "is_new") == [
        ("a", 1, 10**6, True)
    ]
    assert table.superseded_projects().isEmpty()
