"""Tests that the drop report counts rows without shuffling row keys."""

import pytest

from grantmill.features.training_sets import drop_report
from grantmill.vocabulary import PROJECT_KEY
from tests.support import create_df, to_sorted_tuples
from tests.test_line_buckets import get_shuffled_columns

ROWS = "agency string, fill_kind string, n_proj long, label int"
SCREEN_SCHEMA = "agency string, fill_kind string, sparse_columns array<string>, foreign_columns array<string>"
CANDIDATES = [
    ("a", fill_kind, n, label)
    for fill_kind in ("mean", "zero")
    for n, label in enumerate((0, 0, 1, None))
]
COUNT_COLUMNS = ("fill_kind", "label_value", "rows_before", "rows_after")


@pytest.fixture
def report(spark):
    def build_report(retained_rows: list[tuple], zero_fill_sparse_columns: list[str]):
        screen_df = create_df(
            spark,
            SCREEN_SCHEMA,
            [("a", "mean", [], []), ("a", "zero", zero_fill_sparse_columns, [])],
        )
        return drop_report(
            create_df(spark, ROWS, CANDIDATES),
            create_df(spark, ROWS, retained_rows),
            screen_df,
            PROJECT_KEY,
            "label",
        )

    return build_report


def test_project_key_is_not_shuffled(report, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    report_df = report([("a", "mean", 0, 0), ("a", "zero", 2, 1)], [])
    report_df.explain("formatted")
    shuffled_columns = get_shuffled_columns(capsys.readouterr().out)
    assert shuffled_columns and "n_proj" not in shuffled_columns
    mean_counts = [(None, 1, 0), (0, 2, 1), (1, 1, 0)]
    zero_counts = [(None, 1, 0), (0, 2, 0), (1, 1, 1)]
    assert to_sorted_tuples(report_df, *COUNT_COLUMNS) == [
        *(("mean", *row) for row in mean_counts),
        *(("zero", *row) for row in zero_counts),
    ]


def test_counts_by_original_label_when_label_column_is_dropped_as_sparse(report):
    report_df = report(
        [("a", "mean", 0, 0), ("a", "zero", 2, None), ("a", "zero", 3, None)], ["label"]
    )
    mean_counts = [(None, 1, 0), (0, 2, 1), (1, 1, 0)]
    zero_counts = [(None, 1, 1), (0, 2, 0), (1, 1, 1)]
    assert to_sorted_tuples(report_df, *COUNT_COLUMNS) == [
        *(("mean", *row) for row in mean_counts),
        *(("zero", *row) for row in zero_counts),
    ]
