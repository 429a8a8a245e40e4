"""Tests for deduplicating incoming rows within a batch and against existing rows."""

from grantmill.operators.keys import get_new_rows
from tests.support import create_df, to_sorted_tuples


def test_removes_duplicates_and_existing_rows_in_one_shuffle(spark, capsys):
    df = create_df(
        spark,
        "x string, k int, line int",
        [("a", 1, 1), ("a", 1, 1), ("b", 1, None), (None, 2, None)],
    )
    new_rows_df = get_new_rows(
        df,
        create_df(spark, "k int, line int", [(1, None), (1, None), (3, 1)]),
        ["k", "line"],
    )
    new_rows_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert to_sorted_tuples(new_rows_df) == [(None, 2, None), ("a", 1, 1)]
