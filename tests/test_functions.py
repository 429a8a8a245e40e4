"""Tests for the column functions that parse raw values. Tax numbers and malformed inputs are synthetic."""

import math
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from grantmill.functions.dates import days_between, in_year, read_date
from grantmill.functions.money import (
    to_cents,
    to_euros,
    sum_money,
    exact_sum,
    merge_exact_sums,
)
from grantmill.functions.names import label_of, to_safe_column_names
from grantmill.functions.numbers import (
    finite,
    percent,
    read_amount,
    read_code,
    read_decimal,
)
from grantmill.functions.tax_numbers import is_valid, read_tax_number, valid_kind
from tests.support import create_df, to_sorted_tuples


@pytest.fixture
def check(spark):
    """Assert that a column function maps each input (a value or a tuple of values) to its expected result."""

    def assert_results(column_fn, schema: str, expected: dict) -> None:
        input_df = spark.createDataFrame(
            [key if isinstance(key, tuple) else (key,) for key in expected], schema
        )
        results = input_df.select(column_fn(*map(col, input_df.columns))).collect()
        assert {key: row[0] for key, row in zip(expected, results)} == expected

    return assert_results


def test_parses_supported_date_formats(check):
    expected = {
        "2015-04-10": datetime(2015, 4, 10),
        "10-04-2015": datetime(2015, 4, 10),
        " 1/2/2015 ": datetime(2015, 2, 1),
        "2015-4-1   7:5:09": datetime(2015, 4, 1, 7, 5, 9),
        "29-02-2016": datetime(2016, 2, 29),
        "1900-01-01": datetime(1900, 1, 1),
        "2199-12-31 23:59:59": datetime(2199, 12, 31, 23, 59, 59),
        "2017-10-15 00:30:00": datetime(2017, 10, 15, 0, 30),
        "2015-04-10 e 03-01-2016e2014/1/1 10:00:00": datetime(2016, 1, 3),
        " e ".join(["2015-04-10"] * 5_000 + ["2015-04-11"]): datetime(2015, 4, 11),
    }
    check(read_date, "text string", expected)


def test_invalid_dates_parse_to_null(check):
    invalid_dates = (
        *(
            None,
            "",
            "e",
            "a aguardar",
            "10-04-215",
            "201901-28",
            "15-04-10",
            "2015-04",
            "2015-004-10",
        ),
        *(
            "1899-12-31",
            "2200-01-01",
            "29-02-2015",
            "2015-13-01",
            "2015-04-10 24:00:00",
            "2015-04-10 10:00:60",
        ),
        *("2015-04-10 10:00", "2015-04-10T10:00:00", "2015-04-10\n", "\t2015-04-10"),
        *(
            "2015-04-10 e",
            "2015-04-10 e 2015-02-30",
            "2015-04-10 E 2015-04-11",
            "2015-04-10 e seguintes",
        ),
    )
    check(read_date, "text string", dict.fromkeys(invalid_dates))


def test_days_between_rounds_down_and_ignores_daylight_saving(check):
    expected = {
        (datetime(2020, 1, 1, 12), datetime(2020, 1, 2, 11)): 0,
        (datetime(2020, 1, 1, 12), datetime(2020, 1, 1, 11)): -1,
        (datetime(2017, 10, 14), datetime(2017, 10, 16)): 2,
        (None, datetime(2020, 1, 1)): None,
    }
    check(days_between, "start timestamp_ntz, end timestamp_ntz", expected)


def test_in_year_replaces_year(check):
    expected = {
        (datetime(2006, 3, 4, 5, 6, 7), 2016): datetime(2016, 3, 4, 5, 6, 7),
        (datetime(2008, 2, 29), 2020): datetime(2020, 2, 28),
        (datetime(2008, 1, 1), 2200): None,
    }
    check(in_year, "moment timestamp_ntz, year int", expected)


def test_parses_amounts(check):
    valid = {"1 234,56": 1234.56, "224.08.": 224.08, "-5": -5.0, "7,": 7.0}
    invalid = (
        None,
        "",
        "-",
        "1.234,56",
        "12,5 €",
        "1\xa0000",
        "5d",
        ".5",
        "+1",
        "1e3",
        "5..",
        "1\n",
    )
    check(read_amount, "text string", valid | dict.fromkeys(invalid))


def test_parses_decimals_and_codes(check):
    invalid = (
        None,
        "",
        "erro",
        "*****",
        "inf",
        "-inf",
        "NaN",
        "1e999",
        "1d",
        "1,5",
        "1-2",
        ".",
        "\t1",
        "9" * 400,
    )
    check(
        read_decimal,
        "text string",
        {" -1.5 ": -1.5, "+2E3": 2000.0, "7": 7.0} | dict.fromkeys(invalid),
    )
    check(
        read_code,
        "text string",
        {" 070220 ": 70220, "70220.0": None, "1234567890": None, "-1": None, "": None},
    )


def test_non_finite_values_become_null(check):
    check(
        finite,
        "value double",
        {1.5: 1.5, math.inf: None, -math.inf: None, math.nan: None, None: None},
    )


def test_percent_rounds_half_to_even(check):
    expected = {
        (1, 800): 0.12,
        (3, 800): 0.38,
        (107, 4000): 2.68,
        (-1, 3): -33.33,
        (1, 0): None,
    }
    check(percent, "part long, whole long", expected)


def test_sum_money_is_exact(spark):
    rows = (
        [("cents", 0.1)] * 1_000
        + [("rounded", 0.004), ("rounded", -0.016), ("none", None)]
        + [("huge", 9e16)] * 2
    )
    rows.append(("mistyped", 5e20))
    totals_df = (
        spark.createDataFrame(rows, "name string, amount double")
        .groupBy("name")
        .agg(sum_money("amount"))
    )
    assert dict(totals_df.collect()) == {
        "cents": 100.0,
        "rounded": -0.02,
        "none": 0.0,
        "huge": 1.8e17,
        "mistyped": 5e20,
    }


def test_half_cent_rounds_away_from_zero_at_any_magnitude(spark):
    expected = {
        0.015: 0.02,
        0.285: 0.29,
        1.005: 1.01,
        -1.005: -1.01,
        1.0049: 1.0,
        50_000_000_000_000.125: 5e13 + 0.13,
    }
    amounts_df = spark.createDataFrame(
        [(amount,) for amount in expected], "amount double"
    )
    assert (
        dict(amounts_df.groupBy("amount").agg(sum_money("amount")).collect())
        == expected
    )


def test_exact_sum_matches_decimal_rounding_and_addition(spark):
    rng = random.Random(1)
    midpoints = [
        (rng.randrange(10 ** rng.randrange(1, 14)) + 0.5) / 100 * rng.choice([1, -1])
        for _ in range(3_000)
    ]
    amounts = [
        *midpoints,
        *(
            math.nextafter(midpoint, direction)
            for midpoint in midpoints
            for direction in (0, 1e30)
        ),
        1e7,
        -9e25,
        9999999.995,
    ]
    expected_cents = [
        Decimal(repr(amount)).scaleb(2).to_integral_value(ROUND_HALF_UP)
        for amount in amounts
    ]
    sums_df = (
        create_df(spark, "id int, amount double", enumerate(amounts))
        .groupBy("id")
        .agg(exact_sum("amount").alias("own"))
    )
    actual = to_sorted_tuples(
        sums_df.select("id", to_cents(col("own")), to_euros(col("own")))
    )
    assert actual == [
        (row_id, cents, float(cents.scaleb(-2)))
        for row_id, cents in enumerate(expected_cents)
    ]
    assert sums_df.agg(to_cents(merge_exact_sums("own"))).first()[0] == sum(
        map(int, expected_cents)
    )


def test_sum_money_error_reports_out_of_range_amount(spark):
    with pytest.raises(Exception, match="the amount 1.0E33 is not money"):
        spark.createDataFrame([(1.0,), (1e33,)], "amount double").agg(
            sum_money("amount")
        ).collect()


def test_normalizes_tax_numbers(check):
    missing = dict.fromkeys((None, "", " ", "0", "0.0", "nan", "None", "<NA>"))
    check(
        read_tax_number,
        "text string",
        {" 123456789.0 ": "123456789", "1.0.0": "1.0", "PT1": "PT1"} | missing,
    )


def test_validates_and_classifies_tax_numbers(check):
    valid = dict.fromkeys(("123456789", "100000010", "100000070", "500000000"), True)
    invalid = dict.fromkeys(
        ("123456780", "12345678", "ABC456789", "123456789\n", "0"), False
    )
    check(is_valid, "number string", valid | invalid | {None: None})
    kinds = {
        "123456789": "singular",
        "300000006": "estrangeiro",
        "500000000": "coletivo",
        "900000007": "outro",
    }
    check(valid_kind, "number string", kinds | {"123456780": None})


def test_safe_column_names_are_case_insensitively_unique_and_reversible():
    labels = ["Foz", "FOZ", "foz", "foz ", "Foz~2", "a.b`c", "${x}", "$~{x}"]
    names = to_safe_column_names(labels)
    assert len({name.lower() for name in names.values()}) == len(labels)
    assert all(
        label_of(name) == label and "${" not in name for label, name in names.items()
    )
    assert names["a.b`c"] == "a.b`c"
