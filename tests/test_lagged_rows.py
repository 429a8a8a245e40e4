"""Tests that a company's lagged years are collected per project in one lookup, without duplicates."""

import pytest

from grantmill.operators import periods
from tests.support import create_df, to_sorted_tuples

MAX_YEAR = 2**31 - 1


@pytest.mark.parametrize("most_groups", [periods.MOST_GROUPS, 1])
def test_collects_each_year_once_per_group_with_and_without_hot_keys(
    spark, monkeypatch, most_groups
):
    monkeypatch.setattr(periods, "MOST_GROUPS", most_groups)
    history_rows = [
        ("a", 1, 10),
        ("a", 2, None),
        ("a", 3, 30),
        ("a", 4, 40),
        ("a", MAX_YEAR, 50),
        ("b", 1, 60),
    ]
    lookup_keys = [
        (1, "a", 3),
        (1, "a", 3),
        (1, "a", 4),
        (1, "a", None),
        (1, "b", 2),
        (2, "a", 2),
        (3, None, 2),
    ]
    lookup_keys += [(4, "a", -MAX_YEAR - 1), (5, "unknown", 2)]
    history_df = create_df(spark, "k string, year int, x int", history_rows)
    keys_df = create_df(spark, "g int, k string, year int", lookup_keys)
    lagged_df = periods.collect_lagged_rows(history_df, keys_df, ["k"], "year", (1, 2))
    years = to_sorted_tuples(lagged_df.selectExpr("g", "k", "sort_array(earlier.year)"))
    assert years == [(1, "a", [1, 2, 3]), (1, "b", [1]), (2, "a", [1])]
    lag_columns = (periods.row_at_lag("year", lag) for lag in (1, 2))
    assert to_sorted_tuples(
        keys_df.distinct()
        .join(lagged_df, ["g", "k"])
        .select("g", "k", "year", *lag_columns)
    ) == [
        (1, "a", None, None, None),
        (1, "a", 3, (2, None), (1, 10)),
        (1, "a", 4, (3, 30), (2, None)),
        (1, "b", 2, (1, 60), None),
        (2, "a", 2, (1, 10), None),
    ]
