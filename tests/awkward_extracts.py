"""Generate a fuzzed copy of a source directory. All corrupt values here are synthetic test data."""

import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from grantmill.sources.schemas import APPLICATION_DATE_TEXTS, SCHEMAS, SHARED_LISTS
from grantmill.vocabulary import LINE_DATE_STRING_COLUMNS, RATIOS
from tests.support import write_rows

NON_NULLABLE_COLUMNS = {
    "agency",
    "n_proj",
    "topico",
    "familia",
    "ficheiro",
    "origem",
    "loaded_at",
    "entry_no",
    "lista",
}

EDGE_CASE_DATES = (
    *(
        "",
        " ",
        "e",
        "2016-02-30",
        "29-02-2015",
        "1899-12-31",
        "2200-01-01",
        "2016-01-01\n",
        "2016-01-01 24:00:00",
    ),
    *(
        "2016-01-01 e",
        "2016-01-01T10:00:00",
        "２０１６-01-01",
        "2016-01-01 10:00",
        "17-06-216",
    ),
    *(
        "1900/1/1",
        " 31/12/2199  23:59:59 ",
        "2008-02-29 1:2:3",
        "1-1-2007",
        "2017-10-15 00:30:00",
    ),
    *("2016-1-5e4/3/2017", "2019-01-01 e 2018-01-01 0:0:1 e 5-5-2005"),
)
EDGE_CASE_TAX_NUMBERS = (
    "",
    " ",
    "0.0",
    "nan.0",
    "None",
    "123456789.0.0",
    " 100000070 ",
    "123456789\n",
    "１２３",
    "😀",
    "\uffff",
)
EDGE_CASE_NUMBERS = (
    "",
    " 1.5 ",
    "+2e3",
    "1e999",
    "NaN",
    "Infinity",
    "1d",
    "0x1p3",
    "1,5",
    "\t1",
    "-0",
    "1-2",
)
EDGE_CASE_DOUBLES = (math.nan, math.inf, -math.inf, 0.0)
EDGE_CASE_NAMES = (
    "",
    " ",
    "nulo",
    "Foz",
    "FOZ",
    "foz ",
    "a.b",
    "a`b",
    "it's",
    'say "x"',
    "a\\",
    "${env:HOME}",
    "Foz~2",
    "{0}",
)

EDGE_CASES_BY_COLUMN = {
    **dict.fromkeys(
        (*LINE_DATE_STRING_COLUMNS, *APPLICATION_DATE_TEXTS, "evt_data"),
        EDGE_CASE_DATES,
    ),
    **dict.fromkeys(
        ("nif", "doc_nif", "nif_promotor", "nif_consultora"), EDGE_CASE_TAX_NUMBERS
    ),
    **dict.fromkeys(
        (
            "concelho_promotor",
            "concelho_resumo",
            "tipologia",
            "dominio",
            "cert_sn",
            "dimensao",
        ),
        EDGE_CASE_NAMES,
    ),
    **dict.fromkeys(RATIOS, EDGE_CASE_NUMBERS),
    "n_doc": ("", "007", "2_0", "2_00", "10_9", "1234567890", "2\n", " 2", "2_1_1"),
    "familia": ("APPI", "other"),
    "doc_pais": ("", "nan", "<NA>", "None", "PT "),
    "pg_valor_doc": ("", "1 000,5,", "5..", ".5", "-0", "+1", "1e3", "12\n"),
    "poc_conta": ("", "622.0.0", " 622", "442.0"),
    "cae": ("", " 70220 ", "070220", "70220.0", "1234567890"),
    "amostra": ("", "\r\n", '"', "\\", " x\ry ", "#"),
    "ano_cand": (2017, 2020, 2300),
}


def write_fuzzed_copy(
    source: Path, destination: Path, seed: int, rate: float = 0.008
) -> str:
    """Copy every table, injecting nulls, edge-case values, duplicates, conflicting rows and a third agency."""
    rng = random.Random(seed)
    for table in SCHEMAS:
        rows = pq.read_table(source / f"{table}.parquet").to_pylist()
        if table not in SHARED_LISTS:
            rows += [
                row | {"agency": "c/ç"}
                for row in rows
                if row["agency"] == "a" and row.get("n_proj", 0) % 5 < 2
            ]
            rows += rng.sample(rows, len(rows) // 25)
        rows = [_fuzz_row(table, row, rng, rate) for row in rows]
        rng.shuffle(rows)
        write_rows(destination / f"{table}.parquet", table, rows)
    return str(destination)


def _fuzz_row(table: str, row: dict, rng: random.Random, rate: float) -> dict:
    fuzzed_row = dict(row)
    for column, value in row.items():
        edge_cases = (
            EDGE_CASE_DOUBLES
            if isinstance(value, float)
            else EDGE_CASES_BY_COLUMN.get(column, ())
        )
        type_matches = edge_cases and type(value) is type(edge_cases[0])
        if type_matches and rng.random() < (
            rate * 15 if edge_cases is EDGE_CASE_NAMES else rate * 2
        ):
            fuzzed_row[column] = rng.choice(edge_cases)
        elif column not in NON_NULLABLE_COLUMNS and rng.random() < rate:
            fuzzed_row[column] = None
    return fuzzed_row
