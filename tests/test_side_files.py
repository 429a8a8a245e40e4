"""Tests for files supplied by other teams and the agencies' manually maintained lists. All data is synthetic."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from grantmill.errors import DataCheckError
from grantmill.features.accounts import get_ratio_names
from grantmill.operators.column_types import with_lossless_types
from grantmill.operators.columns import disambiguate_column_names
from grantmill.plans import ineligibility
from grantmill.plans.run import Run
from grantmill.plans.supplied import store_supplied
from grantmill.vocabulary import RATIOS
from tests.small_agency import SUPPLIER, TABLES, write_small_agency
from tests.support import create_df, to_sorted_tuples, write_csv


@pytest.fixture
def supplied(tmp_path) -> str:
    supplied_dir = tmp_path / "supplied"
    write_csv(
        supplied_dir / "a/annulments/1.csv",
        [["n_proj", "anulado", "porte do projeto"], [1, 1, "grande"], [2, 0, ""]],
    )
    write_csv(
        supplied_dir / "a/text_lines/1.csv",
        [["tm.fonte/1", "n_proj"], [0.5, 1], [0.5, 1], [1, 2], [2, 2], ["inf", 9]],
    )
    write_csv(supplied_dir / "b/text_lines/1.csv", [["n_proj", "only_b"], [1, 2**40]])
    write_csv(supplied_dir / "a/text_annulments/1.csv", [["n_proj", "unused"]])
    return str(supplied_dir)


def test_strict_run_raises_on_conflicting_rows_in_supplied_file(spark, supplied):
    with pytest.raises(DataCheckError, match="clashing_text_lines"):
        store_supplied(
            Run(spark, "unused", supplied_dir=supplied, strict=True), "text_lines"
        )


def test_type_inference_preserves_precision(spark):
    large_integers = "12345678901234567891", "12345678901234567892"
    cases = [
        (("1", "nan"), "int", (1, None)),
        ((None, "<NA>"), "int", (None, None)),
        (("9007199254740993", "+1"), "bigint", (2**53 + 1, 1)),
        (("0.10000000000000001", "-Infinity"), "double", (0.1, None)),
        (("1.0E30", "0.0"), "double", (1e30, 0)),
        (large_integers, "decimal(38,0)", tuple(map(int, large_integers))),
        (("9007199254740993", "0.5"), "decimal(38,1)", (2**53 + 1, 0.5)),
        (
            ("0.1234567890123456789", "2e3"),
            "decimal(38,19)",
            (Decimal("0.1234567890123456789"), 2000),
        ),
        *(
            (raw_values, "string", raw_values)
            for raw_values in [
                ("007", "7"),
                ("1" * 39, "1"),
                ("1e-999", "inf"),
                (" 1", "nan"),
            ]
        ),
    ]
    raw_values, expected_types, expected_values = zip(*cases)
    df = create_df(
        spark, ", ".join(f"c{i} string" for i in range(len(cases))), zip(*raw_values)
    )
    typed_df = with_lossless_types(df, df.columns)
    assert tuple(dtype for _, dtype in typed_df.dtypes) == expected_types
    assert tuple(zip(*typed_df.collect())) == expected_values


def test_supplied_file_types_are_inferred_per_agency(spark, tmp_path):
    write_csv(
        tmp_path / "a/text_lines/1.csv",
        [["n_proj", "m", "n"], [1, "0.5", 1], [1, "0.50", 1], [2, "inf", 2]],
    )
    write_csv(
        tmp_path / "b/text_lines/1.csv",
        [["n_proj", "m", "n"], [1, "high", 0.5], [2, "0.50", 1]],
    )
    with Run(spark, "unused", supplied_dir=str(tmp_path), strict=True) as run:
        combined_df = store_supplied(run, "text_lines")
    assert to_sorted_tuples(run.table("text_lines").of("a").read(), "n_proj", "m") == [
        (1, 0.5),
        (2, None),
    ]
    assert to_sorted_tuples(run.table("text_lines").of("b").read(), "n_proj", "m") == [
        (1, "high"),
        (2, "0.50"),
    ]
    assert run.table("text_lines").of("c").read().isEmpty()
    assert combined_df.dtypes[2:] == [
        ("m", "double"),
        ("n", "double"),
        ("m~2", "string"),
    ]


def test_suffix_is_repeated_until_column_name_is_unique():
    assert disambiguate_column_names(["a", "a_x", "b"], ["A", "A_y", "c"]) == [
        "a_x_x",
        "a_x",
        "b",
        "A_y_y",
        "A_y",
        "c",
    ]


def test_each_agency_uses_its_own_lists_or_falls_back_to_defaults(spark, tmp_path):
    copied_rows = {
        table: [row | {"agency": agency} for agency in "bc" for row in TABLES[table]]
        for table in ("invoice_lines", "expense_reviews")
    }
    lists_dir = tmp_path / "lists"
    write_csv(
        lists_dir / "a/ratios/1.csv",
        [["why", "ratio"], ["", "mscore"], ["twice", "mscore"], ["", ""], ["", "aqi"]],
    )
    write_csv(lists_dir / "b/ratios/1.csv", [["ratio"]])
    write_csv(
        lists_dir / "a/consultants/1.csv", [["nif"], [f" {SUPPLIER}0.0"], ["nan"]]
    )
    write_csv(lists_dir / "b/closing_projects/1.csv", [["n_proj"], [1], [1], [""]])
    source_dir = write_small_agency(tmp_path / "source", **copied_rows)
    with Run(
        spark, source_dir, str(tmp_path / "output"), lists_dir=str(lists_dir)
    ) as run:
        ineligibility.transform(run)

    for agency, expected_ratios in {
        "a": ["aqi", "mscore"],
        "b": [],
        "c": list(RATIOS),
    }.items():
        parquet_path = next(
            tmp_path.glob(
                f"output/*/{ineligibility.FEATURE_TABLE}/*/agency={agency}/*.parquet"
            )
        )
        assert get_ratio_names(pq.read_schema(parquet_path).names) == expected_ratios
    first_lines_df = run.load(ineligibility.FEATURE_TABLE).where("n_linha = 1")
    assert to_sorted_tuples(
        first_lines_df.where("em_encerramento = 1"), "agency", "n_proj"
    ) == [("a", 2), ("b", 1), ("c", 2)]
    assert first_lines_df.where("consultor_imputado = 1").isEmpty()
