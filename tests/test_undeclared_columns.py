"""Tests for profiling files that have no declared schema. All test data is synthetic."""

import math
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from grantmill.errors import ExtractSchemaError
from grantmill.profiles.undeclared import profile_folder
from tests.support import to_sorted_tuples, write_csv


def test_profiles_arbitrary_tables_in_folder(spark, tmp_path):
    # Both UTC timestamps map to the same local time in the session time zone (DST overlap).
    timestamps = [datetime(2018, 2, 18, hour, 30, tzinfo=UTC) for hour in (1, 2, 2, 2)]
    columns = {
        "value": pa.array([0.0, -0.0, math.nan, 3.0], pa.float32()),
        "a.b c": ["1", "1", "01", None],
    }
    pq.write_table(
        pa.table(columns | {"agency": timestamps, "raw": [b"\xfe", b"\xff"] * 2}),
        tmp_path / "new.parquet",
    )
    pq.write_table(
        pa.table({"n": pa.array([], pa.int64())}), tmp_path / "empty.parquet"
    )
    write_csv(tmp_path / "raw/deep/1.csv", [["n"], [1], ["1.0"], [4]])
    write_csv(tmp_path / "raw.csv", [["n"]])
    (tmp_path / "notes.txt").write_text("not a table")
    profile_columns = (
        "table_name",
        "column_name",
        "n_null",
        "n_distinct",
        "pct_top",
        "mean_value",
        "p75",
    )
    assert to_sorted_tuples(profile_folder(spark, str(tmp_path)), *profile_columns) == [
        ("empty", "n", 0, 0, None, None, None),
        ("new", "a.b c", 1, 2, 50, None, None),
        ("new", "agency", 0, 2, 75, None, None),
        ("new", "raw", 0, 2, 50, None, None),
        ("new", "value", 1, 2, 50, 1, 1.5),
        ("raw.csv", "n", 0, 0, None, None, None),
        ("raw/deep/1.csv", "n", 0, 2, 66.67, 2, 2.5),
    ]
    assert to_sorted_tuples(
        profile_folder(spark, str(tmp_path), ["raw.csv"]), "table_name"
    ) == [("raw.csv",)]
    with pytest.raises(ExtractSchemaError, match="absent"):
        profile_folder(spark, str(tmp_path), ["absent"])


def test_distinguishes_nested_values_and_profiles_struct_fields_separately(
    spark, tmp_path
):
    map_entries = [("a", 1), ("b", 2)]
    columns = {
        "tags": [["a, b"], ["a", "b"], [None], ["null"]],
        "by_name": pa.array(
            [map_entries, map_entries[::-1], [], None], pa.map_(pa.string(), pa.int8())
        ),
        "at": [
            {"x": 0.0, "in": {"n": 1}},
            {"x": -0.0, "in": {"n": 1}},
            {"x": math.inf, "in": {"n": 4}},
            None,
        ],
        "at.x": [7] * 4,
    }
    pq.write_table(pa.table(columns), tmp_path / "nested.parquet")
    assert to_sorted_tuples(
        profile_folder(spark, str(tmp_path)),
        "column_name",
        "n_null",
        "n_distinct",
        "top_count",
        "p50",
    ) == [
        ("at", 1, 2, 2, None),
        ("at.in", 1, 2, 2, None),
        ("at.in.n", 1, 2, 2, 1),
        ("at.x", 0, 1, 4, 7),
        ("at.x~", 2, 1, 2, 0),
        ("by_name", 1, 2, 2, None),
        ("tags", 0, 4, 1, None),
    ]
