"""Check that the approximate profiles stay within their error bounds, measured against exact counts."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from grantmill.profiles import sketches
from tests.support import write_extracts


@pytest.fixture(scope="module")
def lines():
    """Generate enough synthetic lines, with a hot supplier and a long tail, to push every sketch out of exact mode."""
    rng = random.Random(6)

    def sample_supplier() -> str:
        return rng.choices(
            ["1", " 1.0", "2", "3", "nan", str(rng.randrange(10**6))],
            [30, 3, 0.6, 0.2, 2, 64],
        )[0]

    rows = [
        {
            "agency": "a",
            "n_proj": rng.randrange(30_000),
            "doc_nif": sample_supplier(),
            "doc_pais": rng.choice(["PT", "pt", "", None]),
            "doc_valor": rng.choice(
                [
                    0.0,
                    math.nan,
                    None,
                    rng.lognormvariate(5, 2),
                    rng.lognormvariate(5, 2),
                ]
            ),
            "loaded_at": datetime(rng.choice([2019, 2020]), 1, 1),
        }
        for _ in range(60_000)
    ]
    return [
        *rows,
        {"agency": "b", "n_proj": 1, "doc_nif": "1", "loaded_at": datetime(2019, 1, 1)},
    ]


@pytest.fixture(scope="module")
def source(lines, tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("sketches"), invoice_lines=lines)


def get_non_missing_values(lines, agency: str, column: str) -> list:
    values = (line.get(column) for line in lines if line["agency"] == agency)
    return [value for value in values if value is not None and value is not math.nan]


def test_percentiles_are_within_rank_error_bound(spark, source, lines):
    amounts = sorted(get_non_missing_values(lines, "a", "doc_valor"))
    rows = sketches.approx_percentiles(spark, source).collect()
    assert [(row.agency, row.column_name, row.n_values) for row in rows] == [
        ("a", "doc_valor", len(amounts))
    ] * 7
    for row in rows:
        assert (
            bisect_left(amounts, row.estimate)
            <= (row.pct / 100 + 0.001) * len(amounts) + 1
        )
        assert (
            bisect_right(amounts, row.estimate)
            >= (row.pct / 100 - 0.001) * len(amounts) - 1
        )


def test_distinct_counts_are_within_five_percent(spark, source, lines):
    estimates = {
        (row.agency, row.column_name): row
        for row in sketches.approx_distinct_values(spark, source).collect()
    }
    for agency in "ab":
        for column in (
            "n_proj",
            "doc_nif",
            "doc_pais",
            "doc_valor",
            "loaded_at",
            "ppi",
        ):
            values = get_non_missing_values(lines, agency, column)
            assert estimates[agency, column].n_filled == len(values)
            assert estimates[agency, column].approx_distinct == pytest.approx(
                len(set(values)), rel=0.05
            )


def test_frequent_values_include_all_heavy_hitters_and_exclude_rare_values(
    spark, source, lines
):
    rows = sketches.approx_frequent_values(spark, source).collect()
    for column in sketches.HIGH_CARDINALITY_COLUMNS:
        counts = Counter(get_non_missing_values(lines, "a", column))
        total = counts.total()
        reported = {
            row.value_text: row
            for row in rows
            if (row.agency, row.column_name) == ("a", column)
        }
        assert {
            value for value, n in counts.items() if n >= 0.005 * total
        } <= reported.keys()
        for value, row in reported.items():
            assert row.n_values == total and counts[value] >= 0.0025 * row.n_values
            assert abs(row.approx_count - counts[value]) <= 0.0025 * row.n_values


def test_supplier_reach_counts_distinct_projects_across_years(spark, source, lines):
    projects_by_key = defaultdict(list)
    for line in lines:
        if line["doc_nif"] not in ("nan", "0"):
            for period in (str(line["loaded_at"].year), "all"):
                projects_by_key[
                    line["agency"], line["doc_nif"].strip().removesuffix(".0"), period
                ].append(line["n_proj"])
    estimates = {
        row[:3]: row for row in sketches.approx_supplier_reach(spark, source).collect()
    }
    assert estimates.keys() == projects_by_key.keys()
    for key, project_ids in projects_by_key.items():
        assert estimates[key].n_rows == len(project_ids)
        assert abs(
            estimates[key].approx_projects - len(set(project_ids))
        ) <= 0.05 * len(set(project_ids))
