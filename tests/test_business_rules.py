"""Tests for business rules on synthetic data, mostly with hand-computed expected results."""

import random
from datetime import datetime

from grantmill.audits.documents import document_disagreements, version_order_audit
from grantmill.audits.lists import cell_patch_audit
from grantmill.networks.suppliers import supplier_rings
from grantmill.plain_sql import plain_sql
from grantmill.plans.applications import funding_mix, main_activity
from grantmill.plans.corrections import consultant_imputation, payment_date_repair
from grantmill.plans.lines import (
    current_invoice_lines,
    line_spend_shares,
    payment_request_table,
)
from tests.support import assert_tables_equal, run_sql, to_sorted_tuples, write_extracts


def test_current_document_is_selected_by_agency_specific_rule(spark, tmp_path):
    documents = [
        ("appi", "9_1"),
        ("appi", "9_10"),
        ("appi", "9_9"),
        ("appi", "10"),
        ("appi", "v11"),
        ("appi", None),
    ]
    rows = [
        {
            "agency": agency,
            "n_proj": project,
            "familia": family,
            "n_doc": doc_number,
            "amostra": doc_number,
        }
        for agency in "ab"
        for project, closing_documents in ((1, []), (2, [("facie", "1")]))
        for family, doc_number in documents + closing_documents
    ]
    current_df = current_invoice_lines(
        spark, write_extracts(tmp_path, invoice_lines=rows * 2)
    )
    assert to_sorted_tuples(
        current_df, "agency", "n_proj", "familia", "n_doc", "amostra"
    ) == [
        ("a", 1, "appi", 10, "10"),
        ("a", 2, "facie", 1, "1"),
        ("b", 1, "appi", 9, "9_9"),
        ("b", 2, "appi", 9, "9_9"),
    ]


def test_spend_shares_exclude_voided_and_conflicting_lines_and_avoid_division_by_zero(
    spark, tmp_path
):
    lines = [
        {"n_linha": 1, "ppi": 1, "desp_eleg": 30.0, "doc_nif": "11"},
        {"n_linha": 2, "ppi": 1, "desp_eleg": 10.0, "doc_nif": " 11.0"},
        {"n_linha": 3, "ppi": 2, "desp_eleg": None},
        {"n_linha": 4, "ppi": None, "desp_eleg": 60.0, "doc_nif": "nan"},
        {"n_linha": 5, "ppi": 1, "desp_eleg": 500.0, "c_an": "X"},
        {"n_linha": 6, "ppi": 1, "desp_eleg": 1.0},
        {"n_linha": 6, "ppi": 1, "desp_eleg": 2.0},
    ]
    shares_df = line_spend_shares(
        spark,
        write_extracts(
            tmp_path, invoice_lines=[{"n_doc": "1"} | line for line in lines]
        ),
    )
    assert to_sorted_tuples(
        shares_df,
        "n_linha",
        "total_desp_eleg_ppi",
        "contrib_rubrica_ppi",
        "contrib_fornc_desp_proj",
    ) == [
        (1, 40.0, 0.75, 0.4),
        (2, 40.0, 0.25, 0.4),
        (3, 0.0, None, 0.6),
        (4, None, None, 0.6),
    ]


def test_funding_mix_percentages(spark, tmp_path):
    funding_rows = [
        {"n_proj": 1, "rubrica": 1, "val_p1": 0.5, "val_7": 0.5},
        {"n_proj": 1, "rubrica": 4, "val_0": 799.0},
        {"n_proj": 1, "rubrica": 9, "val_0": 5000.0},
        {"n_proj": 2, "rubrica": 1, "val_0": 5.0},
        {"n_proj": 2, "rubrica": 2, "val_0": -5.0},
        {"n_proj": 3, "rubrica": 9, "val_0": 5.0},
    ]
    mix_df = funding_mix(spark, write_extracts(tmp_path, funding_lines=funding_rows))
    assert to_sorted_tuples(mix_df) == [
        ("a", 1, 0.12, 0.0, 99.88),
        ("a", 2, 0.0, 0.0, 0.0),
    ]


def test_main_activity_uses_latest_lookup_entries_and_breaks_ties_by_longest_name(
    spark, tmp_path
):
    lookup_entries = [
        ("10", 5, "Old"),
        ("10", 36, "Longest of all"),
        ("20", 37, "Short"),
        ("30", 36, "New"),
    ]
    shares = [
        (1, "10", 50.0),
        (1, "20", 50.0),
        (2, "10", 60.0),
        (3, "unlisted", 90.0),
        (3, "10", 10.0),
    ]
    source_dir = write_extracts(
        tmp_path,
        lookup_lists=[
            {
                "entry_no": entry_no,
                "lista": "cae",
                "codigo": code,
                "grupo": group,
                "texto": name,
            }
            for entry_no, (code, group, name) in enumerate(lookup_entries)
        ],
        application_details=[
            {"n_proj": n, "topico": "cae", "cae": code, "perc": share}
            for n, code, share in shares
        ],
    )
    assert to_sorted_tuples(main_activity(spark, source_dir)) == [
        ("a", 1, 37, "Short", "servicos"),
        ("a", 2, 36, "New", "industria"),
    ]


def test_payment_date_repair_applies_each_rule(spark, tmp_path):
    cases = {
        1: (2016, "2017-01-01", "2008-02-29 10:20:30"),
        2: (2020, "2021-01-01", "2010-05-05"),
        3: (2018, "2019-01-01", "2001-05-05"),
        4: (2018, "2017-01-01", "2001-05-05"),
        5: (2018, "2019-01-01", "2018-05-05"),
    }
    source_dir = write_extracts(
        tmp_path,
        applications=[
            {"n_proj": n, "ano_cand": year} for n, (year, _, _) in cases.items()
        ],
        invoice_lines=[
            {
                "n_proj": n,
                "n_doc": "1",
                "n_linha": 1,
                "doc_data": invoice_date,
                "pg_data": payment_date,
            }
            for n, (_, invoice_date, payment_date) in cases.items()
        ],
    )
    assert to_sorted_tuples(
        payment_date_repair(spark, source_dir), "n_proj", "rule_no", "data_pagamento"
    ) == [
        (1, 1, datetime(2018, 2, 28, 10, 20, 30)),
        (2, 2, datetime(2020, 5, 5)),
        (3, 3, datetime(2019, 5, 5)),
        (4, 4, datetime(2018, 5, 5)),
    ]


def test_consultant_is_imputed_per_line(spark, tmp_path):
    base_line = {
        "n_doc": "1",
        "n_linha": 1,
        "n_ordem": None,
        "doc_nif": "77",
        "poc_conta": "622.0",
    }
    source_dir = write_extracts(
        tmp_path,
        applications=[
            {"n_proj": 1, "nif_consultora": "nan"},
            {"n_proj": 2, "nif_consultora": "88"},
        ],
        investment_lines=[
            {"n_proj": n, "n_doc": "1", "n_ordem": None, "classe": 220}
            for n in (1, 2, 3)
        ],
        invoice_lines=[
            *(base_line | {"n_proj": n} for n in (1, 2, 3, 4)),
            base_line | {"n_linha": 2, "poc_conta": "432"},
        ],
        company_accounts=[{"nif": "77", "ano": 2012, "cae": "70220"}],
    )
    assert to_sorted_tuples(
        consultant_imputation(spark, source_dir).drop("agency")
    ) == [
        (1, 1, 1, "77"),
        (1, 2, 0, "0"),
        (2, 1, 0, "88"),
        (3, 1, 1, "77"),
        (4, 1, 0, None),
    ]


def test_cell_patch_audit_reports_each_outcome(spark, tmp_path):
    patches = [
        ("tipo", 1, "x"),
        ("doc_data", 1, "x"),
        ("doc_data", 1, None),
        ("pg_data", 1, None),
        ("pg_data", 2, "x"),
    ]
    source_dir = write_extracts(
        tmp_path,
        invoice_lines=[{"n_doc": "1", "n_linha": 1, "doc_data": "2015-01-01"}],
        lookup_lists=[
            {
                "entry_no": entry_no,
                "lista": "patch",
                "n_doc": 1,
                "codigo": column,
                "n_linha": line_number,
                "texto": text,
            }
            for entry_no, (column, line_number, text) in enumerate(patches)
        ],
    )
    assert to_sorted_tuples(
        cell_patch_audit(spark, source_dir), "entry_no", "outcome", "old_text"
    ) == [
        (0, "invalid", None),
        (1, "overridden", None),
        (2, "applied", "2015-01-01"),
        (3, "unchanged", None),
        (4, "no_line", None),
    ]


def test_minor_version_mismatch_is_reported_except_for_agency_a(spark, tmp_path):
    older_rows, newer_rows = (
        [{"agency": agency, "n_doc": doc_number} for agency in "ab"]
        for doc_number in ("3_1", "3_2")
    )
    source_dir = write_extracts(
        tmp_path,
        expense_reviews=older_rows,
        investment_lines=newer_rows,
        invoice_lines=older_rows + newer_rows,
    )
    assert to_sorted_tuples(document_disagreements(spark, source_dir)) == [
        ("b", 1, "appi/3_1", "appi/3_2", "appi/3_2")
    ]


def test_version_order_audit_reports_lines_lost_to_lexicographic_order(spark, tmp_path):
    lines = [
        {"agency": "b", "n_doc": doc_number, "n_linha": line_number}
        for doc_number, line_number in [("9", 1), ("10", 1), ("10", 2)]
    ]
    source_dir = write_extracts(tmp_path, invoice_lines=lines)
    assert to_sorted_tuples(version_order_audit(spark, source_dir)) == [
        ("b", 1, "9_0", "10_0", 1, 2, 1)
    ]


def test_supplier_ring_requires_two_shared_projects_and_20_percent_overlap_per_supplier(
    spark, tmp_path
):
    projects_by_supplier = {
        "A": [1, 2],
        "B": [1, 2, 3, 4],
        "C": range(3, 13),
        "D": [1, 2, *range(20, 29)],
        "E": [1],
        "0": [1, 2],
    }
    lines = [
        {"n_proj": project, "n_doc": "1", "n_linha": ord(supplier), "doc_nif": supplier}
        for supplier, projects in projects_by_supplier.items()
        for project in projects
    ]
    rings_df = supplier_rings(
        spark, write_extracts(tmp_path, invoice_lines=lines)
    ).drop("agency")
    assert to_sorted_tuples(rings_df) == [
        ("A", 1, "A", 3, 4),
        ("B", 2, "A", 3, 4),
        ("C", 1, "A", 3, 4),
    ]


def test_date_parsing_matches_reference_sql_on_fuzzed_input(spark, tmp_path):
    rng = random.Random(10)

    def generate_date() -> str:
        fields = [rng.randint(1890, 2210), rng.randint(1, 12), rng.randint(1, 31)][
            :: rng.choice([1, -1])
        ]
        time = f" {rng.randint(0, 24)}:{rng.randint(0, 60):02}:{rng.randint(0, 60)}"
        return rng.choice("-/").join(map(str, fields)) + rng.choice(["", time])

    def inject_typo(text: str) -> str:
        position = rng.randrange(len(text) + 1)
        return (
            text[:position]
            + rng.choice([*"0129-/: e\n", ""])
            + text[position + rng.randint(0, 1) :]
        )

    date_lists = (
        rng.choice(["e", " e "]).join(generate_date() for _ in range(rng.randint(1, 3)))
        for _ in range(30_000)
    )
    fuzzed_dates = [inject_typo(text) for text in date_lists]
    events = [
        {"n_doc": doc_number, "n_linha": 1, "evt_data": text}
        for doc_number, text in enumerate(fuzzed_dates)
    ]
    source_dir = write_extracts(tmp_path, request_events=events)
    expected = run_sql(source_dir, plain_sql("payment_request_table"))
    assert 1_000 < expected["data_ppi"].null_count < expected.num_rows - 1_000
    assert_tables_equal(payment_request_table(spark, source_dir).toArrow(), expected)
