"""Tests for reading and profiling CSV files with no declared schema. All files, including corrupt ones, are synthetic."""

import gzip
import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from grantmill.errors import ExtractSchemaError
from grantmill.functions.decimals import is_number, canonical_form
from grantmill.profiles.undeclared import profile_csv_extracts, unreadable_files
from grantmill.sources.csv_files import (
    CSV_GLOB,
    HIDDEN_FILE_REASON,
    CsvFiles,
    CsvFolders,
)
from grantmill.sources.locations import Location
from grantmill.sources.schemas import INT
from tests.support import create_df, to_sorted_tuples, write_csv


@pytest.mark.parametrize(
    "line_end, generated_code", [("\n", "FALLBACK"), ("\r\n", "NO_CODEGEN")]
)
def test_multiline_csv_is_split_across_partitions(
    spark, tmp_path, configure, line_end, generated_code
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.codegen.factoryMode": generated_code,
        }
    )
    rng = random.Random(1)
    tokens = ['"', ",", "\n", "\r", "\r\n", " ", "\\", "é😀", "x", '",', '\n"']
    rows = [
        [n, *("".join(rng.choices(tokens, k=rng.randrange(6))) for _ in "ab")]
        for n in range(3000)
    ]
    rows[77][1] = "a value,that is longer than a block\n\n" * 400
    write_csv(tmp_path / "one.csv", [["n", "a\n1", "b"], *rows], "utf-8-sig", line_end)
    location = Location(spark, str(tmp_path))
    result_df = CsvFolders([location]).read(location, {"n": INT}, ["a\n1", "b"])
    assert to_sorted_tuples(result_df) == [
        (n, a or None, b or None) for n, a, b in rows
    ]
    assert result_df.select(spark_partition_id()).distinct().count() > 10


def test_single_line_records_are_not_shuffled(spark, tmp_path, capsys):
    write_csv(tmp_path / "one.csv", [["n", "text"], [1, "plain"], [2, "two\nlines"]])
    write_csv(tmp_path / "two.csv", [["more", "n"], ["x", 3]])
    location = Location(spark, str(tmp_path))
    reader = CsvFolders([location])
    result_df = reader.read(location, {"n": INT}, ["text"])
    assert reader.headings(location) == ["n", "text", "more"]
    assert to_sorted_tuples(result_df) == [(1, "plain"), (2, "two\nlines"), (3, None)]
    result_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_validates_each_file_independently_and_reports_first_error(spark, tmp_path):
    cases = {
        "open.csv": (b'a,b\n1,"x\ny"\n2,"open\n3,4\n', "line 4: a quote never closes"),
        "open header.csv": (b'"a,b\n1,2\n', "line 1: a quote never closes"),
        "long.csv": (
            b'a\n"' + b"x\n" * 60 + b'"\n',
            "line 2: a quote stays open for over 100 bytes",
        ),
        "after.csv": (b'a,b\n"x"y,2\n', "line 2: a quote is out of place"),
        "wide+50%.csv": (
            b"a,b\n1,2\n1,2,3\n1\n",
            "line 3: the row has 3 values, the header 2",
        ),
        "latin.csv": (b"a\n\xe9\n", "line 2: the text is not UTF-8"),
        "mac.csv": (b"a,b\r1,2\r", "line 1: a line ends in CR alone"),
        "same.csv": (b"a,a,a.2\n", "line 1: the headings cannot be told apart"),
        "empty.csv": (b"", "the file is empty"),
        "blank.csv": (b"\n\r\n", "the file is empty"),
        "inches.CSV": (b'\na,,"a"\n5" disk,2,3\n\n4,5,"6"', None),
        "single.csv.gz": (gzip.compress(b"a\n1\n\n2\n"), None),
    }
    for name, (content, _) in cases.items():
        (tmp_path / name).write_bytes(content)
    (tmp_path / "notes.txt").write_text('not "a table')
    files_df = CsvFiles(
        [Location(spark, str(tmp_path))], CSV_GLOB, max_record_bytes=100
    ).files
    errors_by_path = dict(to_sorted_tuples(files_df, "path", "problem"))
    assert errors_by_path == {
        f"file:{tmp_path / name}": error for name, (_, error) in cases.items()
    }
    assert to_sorted_tuples(
        files_df.where("problem IS NULL"), "headings", "n_rows"
    ) == [(["a"], 3), (["a", "unnamed.2", "a.3"], 2)]


def test_canonical_form_is_lossless_and_unique_per_numeric_value(spark):
    rng = random.Random(2)
    integer_parts = [
        "0",
        "1",
        "10",
        "120",
        "12345678901234567891",
        "12345678901234567892",
    ]
    parts = (
        ["", "+", "-"],
        integer_parts,
        ["", ".", ".0", ".5", ".050", ".12"],
        ["", "e0", "E1", "e-2", "e+030", "e-21", "e-400"],
    )
    valid_numbers = [".5", *("".join(map(rng.choice, parts)) for _ in range(2000))]
    invalid_numbers = [
        "007",
        "00.5",
        "-01",
        " 1",
        "1 ",
        "1\n",
        "1,5",
        "1e",
        ".",
        "-",
        "1e999",
        "inf",
        "NaN",
        "0x1",
        "1d",
        "１",
    ]
    input_df = create_df(
        spark, "text string", [(text,) for text in valid_numbers + invalid_numbers]
    )
    actual = to_sorted_tuples(
        input_df.where(is_number(input_df.text)).withColumn(
            "form", canonical_form(input_df.text)
        )
    )
    assert [text for text, _ in actual] == sorted(valid_numbers)
    assert all(Decimal(text) == Decimal(canonical) for text, canonical in actual)
    assert len({canonical for _, canonical in actual}) == len(
        set(map(Decimal, valid_numbers))
    )


def test_corrupt_and_hidden_files_are_reported_and_excluded_from_profile(
    spark, tmp_path
):
    table_dir = tmp_path / "tree/a/lines"
    output = Location(spark, str(tmp_path / "output"))
    hidden_files = ["_draft.csv", ".copy.CSV", "_old/2020/1.csv"]
    for name in (*hidden_files, "_year=2021/1.csv", *(f"{n}.csv" for n in range(9))):
        write_csv(table_dir / name, [["n"], [1]])
    (table_dir / "_SUCCESS").touch()
    compressed = gzip.compress("\n".join(["n", *map(str, range(50_000))]).encode())
    corrupt_files = {
        "cut é+5%.csv.gz": compressed[:-2000],
        "plain.csv.gz": b"n\n1\n" * 9,
        "sum.csv.gz": compressed[:-8] + bytes(8),
    }
    for name, content in {
        **corrupt_files,
        "sound.csv.gz": gzip.compress(b"n\n2\n"),
    }.items():
        (table_dir / name).write_bytes(content)

    profile_df = profile_csv_extracts(spark, str(tmp_path / "tree"), output.path)
    unreadable_names = sorted([*corrupt_files, "_draft.csv", ".copy.CSV", "1.csv"])
    assert to_sorted_tuples(
        profile_df, "n_filled", "max_value", "unreadable_files"
    ) == [(11, 2.0, unreadable_names)]
    reasons = dict(to_sorted_tuples(unreadable_files(output).read(), "path", "reason"))
    assert all(
        reasons[f"file:{table_dir / name}"] == HIDDEN_FILE_REASON
        for name in hidden_files
    )
    assert all(
        reasons[f"file:{table_dir / name}"].startswith(
            "the file cannot be read to its end: "
        )
        for name in corrupt_files
    )


def test_csv_folders_raises_on_truncated_gzip(spark, tmp_path):
    (tmp_path / "cut.csv.gz").write_bytes(gzip.compress(b"n\n1\n2\n")[:-12])
    location = Location(spark, str(tmp_path))
    with pytest.raises(ExtractSchemaError, match="cut.csv.gz cannot be read"):
        CsvFolders([location]).headings(location)


def test_line_ending_is_not_inferred_from_compressed_bytes(spark, tmp_path):
    # mtime=13 makes the first byte of the gzip header's timestamp a CR.
    (tmp_path / "one.csv.gz").write_bytes(gzip.compress(b"n\n1\n2\n", mtime=13))
    location = Location(spark, str(tmp_path))
    assert to_sorted_tuples(CsvFolders([location]).read(location, {"n": INT})) == [
        (1,),
        (2,),
    ]


def test_profile_raises_without_csv_files_and_is_empty_if_none_are_readable(
    spark, tmp_path
):
    with pytest.raises(ExtractSchemaError, match="no CSV file"):
        profile_csv_extracts(spark, str(tmp_path))
    (tmp_path / "empty.csv").touch()
    assert profile_csv_extracts(spark, str(tmp_path)).isEmpty()
