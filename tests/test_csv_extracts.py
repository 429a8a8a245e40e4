"""Tests for CSV extract ingestion, using synthetic files."""

from datetime import datetime

import pytest

from grantmill.errors import ExtractSchemaError
from grantmill.sources.csv_extracts import ingest_csv_extracts
from grantmill.sources.extracts import Extracts
from tests.support import to_sorted_tuples, write_csv

EVENT_HEADER = ["n_proj", "n_doc", "n_linha", "evt_data", "loaded_at"]


@pytest.fixture
def load(spark, tmp_path):
    def ingest(agency: str | None = None) -> Extracts:
        ingest_csv_extracts(
            spark, str(tmp_path / "csv"), str(tmp_path / "stored"), agency
        )
        return Extracts(spark, str(tmp_path / "stored"))

    return ingest


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_string_values_round_trip(tmp_path, load, line_end):
    values = [
        ' say "x", ',
        "a\\",
        '\\"',
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        " ",
        "#",
        "null",
        "ç😀",
        "x" * 9_000,
        "#",
    ]
    rows = [[1, 1, 1, value, "2020-01-02 03:04:05.000006"] for value in [*values, ""]]
    write_csv(
        tmp_path / "csv/a/request_events/1.csv",
        [EVENT_HEADER, *rows],
        line_end=line_end,
    )
    actual = to_sorted_tuples(load()["request_events"], "evt_data", "loaded_at")
    assert actual == [
        (value, datetime(2020, 1, 2, 3, 4, 5, 6)) for value in [None, *sorted(values)]
    ]


def test_last_column_round_trips_with_crlf_line_endings(tmp_path, load):
    values = [
        " padded ",
        "cr\r\nlf\r\n",
        "ends in\r",
        "lone\rcr",
        'say "x"',
        "two\nlines",
    ]
    rows = [[1, 1, 1, "2020-01-02", value] for value in [*values, ""]]
    header = ["n_proj", "n_doc", "n_linha", "loaded_at", "evt_data"]
    write_csv(tmp_path / "csv/a/request_events/1.csv", [header, *rows], line_end="\r\n")
    assert to_sorted_tuples(load()["request_events"], "evt_data") == [
        (value,) for value in [None, *values]
    ]


def test_long_header_is_not_truncated(tmp_path, load):
    extra_columns = [f"{'long ' * 40}\n{i}" for i in range(400)]
    rows = [
        [*extra_columns, *EVENT_HEADER],
        [*extra_columns, 7, 1, 1, "x", "2020-01-02"],
    ]
    write_csv(tmp_path / "csv/a/request_events/1.csv", rows)
    assert to_sorted_tuples(load()["request_events"], "n_proj", "evt_data") == [
        (7, "x")
    ]


def test_hive_default_partition_is_read_as_null(tmp_path, load):
    rows = [["n_proj", "n_doc", "elegivel"], [1, 1, 1]]
    for family in ("__HIVE_DEFAULT_PARTITION__", "appi"):
        write_csv(tmp_path / f"csv/a/expense_reviews/familia={family}/1.csv", rows)
    assert to_sorted_tuples(load()["expense_reviews"], "familia") == [
        (None,),
        ("appi",),
    ]


def test_resolves_columns_by_header_and_partition_values_by_path(tmp_path, load):
    review_rows = [
        [amount, "x", "y", "1_2", 7]
        for amount in ("1.5", "nan", "NaN", "inf", "-Infinity", "")
    ]
    header = ["elegivel", "unwanted", "", "n_doc", "n_proj"]
    write_csv(
        tmp_path / "csv/agency=b/expense_reviews/familia=facie/1.csv",
        [header, *review_rows],
        "utf-8-sig",
    )
    event_rows = [
        ["n_proj", "n_doc_a", "n_doc", "n_linha", "evt_data", "loaded_at"],
        [7, 3, "other", 1, "", "2020-01-01"],
    ]
    write_csv(tmp_path / "csv/agency=b/request_events/1.csv", event_rows)
    extracts = load()
    assert to_sorted_tuples(extracts["expense_reviews"]) == [
        (7, "b", "facie", "1_2", None)
    ] * 5 + [(7, "b", "facie", "1_2", 1.5)]
    assert to_sorted_tuples(extracts["request_events"], "n_doc") == [(3,)]
    assert extracts.agency_tables() == ["request_events", "expense_reviews"]


def test_ingesting_one_agency_preserves_other_partitions(tmp_path, load):
    for agency, project, agency_filter in (
        ("a", 1, None),
        ("b", 2, None),
        ("a", 3, "a"),
    ):
        rows = [["n_proj", "n_doc", "elegivel"], [project, "1", "1"]]
        write_csv(tmp_path / f"csv/{agency}/expense_reviews/appi/1.csv", rows)
        extracts = load(agency_filter)
    assert to_sorted_tuples(extracts["expense_reviews"], "agency", "n_proj") == [
        ("a", 3),
        ("b", 2),
    ]


def test_missing_required_column_raises_schema_error(tmp_path, load):
    write_csv(tmp_path / "csv/b/request_events/1.csv", [EVENT_HEADER])
    with pytest.raises(ExtractSchemaError, match="n_doc_a"):
        load()


@pytest.mark.parametrize(
    "rows",
    [
        [
            ["n_proj", "n_doc", "n_linha", "renamed", "loaded_at"],
            [1, 1, 1, "", "2020-01-01"],
        ],
        [EVENT_HEADER, ["one", 1, 1, "", "2020-01-01"]],
    ],
    ids=["other header", "malformed row"],
)
def test_one_invalid_file_aborts_ingestion_without_partial_output(
    spark, tmp_path, load, rows
):
    for name in "13":
        write_csv(
            tmp_path / f"csv/a/request_events/{name}.csv",
            [EVENT_HEADER, [1, 1, 1, "", "2020-01-01"]],
        )
    write_csv(tmp_path / "csv/a/request_events/2.csv", rows)
    with pytest.raises(Exception, match=r"2\.csv"):
        load()
    assert Extracts(spark, str(tmp_path / "stored")).agency_tables() == []
