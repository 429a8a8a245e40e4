"""Profiling sorts and shuffles only a small subset of a column's values."""

from grantmill.functions.decimals import canonical_form
from grantmill.sources.scratch import materialize
from tests.support import create_df, to_sorted_tuples


def test_canonical_form_strips_trailing_fractional_zeros(spark):
    expected = {
        "100.0": "100",
        "10.": "10",
        "-0.50": "-0.5",
        "-0.00": "0",
        "20.010": "20.01",
        "+1.0": "1",
    }
    expected |= {f"0.{'0' * 20}10": f"0.{'0' * 20}1", f"0.{'0' * 21}10": "0.1e-21"}
    df = create_df(spark, "text string", [(text,) for text in expected])
    assert (
        dict(to_sorted_tuples(df.withColumn("form", canonical_form(df.text))))
        == expected
    )
