"""Tests that jobs apply the Spark settings needed by wide stages to any session and restore them afterwards."""

import math
import time

import pytest
from grantmill.plans.run import Run
from grantmill.session import configured
from grantmill.sources.buckets import Buckets
from grantmill.sources.csv_extracts import ingest_csv_extracts
from grantmill.sources.schemas import SCHEMAS
from grantmill.sources.stored_table import StoredTable
from tests.support import write_csv

WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"


@pytest.fixture
def plain_session(spark):
    """Return a new session without the recommended settings."""
    session = spark.newSession()
    for key in (WRITERS, METHOD_LIMIT):
        session.conf.unset(key)
    return session


def test_settings_are_restored_only_after_last_overlapping_run_exits(
    plain_session, tmp_path
):
    plain_session.conf.set(METHOD_LIMIT, "9000")
    with Run(plain_session, "", str(tmp_path)):
        with Run(plain_session, "", str(tmp_path)):
            assert plain_session.conf.get(METHOD_LIMIT) == "9000"
        assert plain_session.conf.get(WRITERS) == "8"
    assert [plain_session.conf.get(key, None) for key in (WRITERS, METHOD_LIMIT)] == [
        None,
        "9000",
    ]


@pytest.mark.parametrize("buckets", [None, Buckets(["id"], 2)])
def test_store_uses_zstd_and_cleans_up_shuffle_files(spark, tmp_path, buckets):
    def list_shuffle_files() -> set[str]:
        file_listing = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .getAllFiles()
            .mkString("\n")
        )
        return {path for path in file_listing.split("\n") if "shuffle_" in path}

    files_before = list_shuffle_files()
    with Run(spark, "", str(tmp_path)) as run:
        run.store(
            "stage",
            spark.range(100).selectExpr("'a' AS agency", "id % 7 AS id").distinct(),
            buckets=buckets,
        )
        deadline = time.monotonic() + 3
        while list_shuffle_files() - files_before and time.monotonic() < deadline:
            time.sleep(0.05)
        assert not list_shuffle_files() - files_before
    assert {path.suffixes[-2] for path in tmp_path.rglob("*.parquet")} == {".zstd"}


def test_ingestion_uses_concurrent_writers_to_avoid_sort(
    plain_session, tmp_path, monkeypatch
):
    original_replace = StoredTable.replace
    writer_settings = []

    def spy_replace(*args):
        writer_settings.append(plain_session.conf.get(WRITERS))
        return original_replace(*args)

    monkeypatch.setattr(StoredTable, "replace", spy_replace)
    header = [name for name in SCHEMAS["funding_lines"].names if name != "agency"]
    write_csv(
        tmp_path / "csv" / "a" / "funding_lines" / "lines.csv",
        [header, ["1"] * len(header)],
    )
    ingest_csv_extracts(plain_session, str(tmp_path / "csv"), str(tmp_path / "tables"))
    assert writer_settings == ["8"] and plain_session.conf.get(WRITERS) == "0"


def test_repeated_values_compress_better_than_at_zstd_level_1(spark, tmp_path):
    feature_exprs = (
        f"pmod(xxhash64(id div 20, pmod(xxhash64(id), 6), {n}), 100000) / 1000 AS x{n}"
        for n in range(4)
    )
    lines_df = spark.range(40_000, numPartitions=1).selectExpr(
        "'a' AS agency", *feature_exprs
    )

    def write_and_measure_bytes(output_dir) -> int:
        with Run(spark, "", str(output_dir)) as run:
            run.store("stage", lines_df)
        return sum(path.stat().st_size for path in output_dir.rglob("*.parquet"))

    dense_bytes = write_and_measure_bytes(tmp_path / "dense")
    with configured(spark, {"parquet.compression.codec.zstd.level": "1"}):
        assert dense_bytes < 0.97 * write_and_measure_bytes(tmp_path / "fast")
