"""Tests that stages use Parquet dictionary encoding for repeated feature values but not for amounts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from grantmill.operators.guards import Guard
from grantmill.plans.run import Run
from grantmill.sources.parquet import PARQUET_ENABLE_DICTIONARY
from tests.support import to_sorted_tuples


@pytest.fixture
def lines(spark):
    numeric_exprs = (
        f"pmod(xxhash64(id), 50) / 1000 AS {name}"
        for name in ("fornec_mscore_t1", "desp_eleg")
    )
    return spark.range(2_000, numPartitions=1).selectExpr(
        "'a' AS agency", "string(id % 3) AS classe", *numeric_exprs
    )


def get_dictionary_encoded_columns(folder: Path) -> set[str]:
    (path,) = folder.rglob("*.parquet")
    columns = pq.read_metadata(path).row_group(0).to_dict()["columns"]
    return {
        column["path_in_schema"]
        for column in columns
        if "DICTIONARY" in str(column["encodings"])
    }


@pytest.mark.parametrize(
    ("dense", "encoded"), [(True, {"classe", "fornec_mscore_t1"}), (False, {"classe"})]
)
def test_dense_run_dictionary_encodes_features_but_not_amounts(
    spark, lines, tmp_path, dense, encoded
):
    with Run(spark, "", str(tmp_path), dense=dense) as run:
        stored_df = run.store("stage", lines)
    assert get_dictionary_encoded_columns(tmp_path) == encoded and to_sorted_tuples(
        stored_df
    ) == to_sorted_tuples(lines)
    assert spark.conf.get(PARQUET_ENABLE_DICTIONARY, None) is None


def test_store_by_agency_uses_same_dictionary_encoding(spark, lines, tmp_path):
    with Run(spark, "", str(tmp_path)) as run:
        run.store_by_agency("stage", {"a": lines}, lines.schema, lambda _: Guard())
    assert get_dictionary_encoded_columns(tmp_path) == {
        "classe",
        "fornec_mscore_t1",
    } and to_sorted_tuples(run.load("stage")) == to_sorted_tuples(lines)
